"""Restoring disguised words by Viterbi decoding under a character language model."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a writer may have meant by a character, with the cost of the disguise.
LEET = {
    "0": {"o": 0.5}, "1": {"i": 0.5, "l": 1.5}, "2": {"z": 2.0}, "3": {"e": 0.5}, "4": {"a": 0.5},
    "5": {"s": 0.5}, "6": {"g": 2.0, "b": 2.0}, "7": {"t": 0.5}, "8": {"b": 0.5}, "9": {"g": 0.5},
    "@": {"a": 0.5}, "$": {"s": 0.5}, "!": {"i": 0.5, "l": 1.5}, "|": {"l": 0.5, "i": 1.0}, "+": {"t": 0.5},
}
#: Cost of dropping a separator or a digit, and of reading a repeated letter as one.
DROP, REPEAT = 1.0, 0.2
#: Cost of a word that is not among the known ones, besides its letters, and the letters of a word at most.
NEW_WORD, LONGEST_WORD = 5.0, 32
#: Known words: how often each occurs at least, and how many there are at most.
MIN_COUNT, MAX_WORDS = 3, 100_000
#: Symbols of the language model: word end, a-z, and a byte of any other letter.
SYMBOLS = 28
_CLASS = np.zeros(256, np.int32)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27
#: Bytes of text counted at a time, and words of one task that are counted before they are passed on.
BYTES_AT_ONCE, WORDS_AT_ONCE = 1 << 20, 500_000
_NO_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))

_EDGE = b".,;:?\"'()[]{}<>#%&*~`^=/\\_-"
#: A letter: a-z, or one of another alphabet in UTF-8.
_LETTER = rb"(?:[a-z]|[\xc3-\xdf][\x80-\xbf]|\xe1[\xb8-\xbb][\x80-\xbf])"
_SIGN = re.compile(rb"[0-9@$!|+]")
_STRETCHED = re.compile(rb"(%b)\1\1" % _LETTER)
_DISGUISED = re.compile(
    rb"%b[0-9@$!|+*_.\-]+%b|^[0-9@$!|+]+%b{2}|%b" % (_LETTER, _LETTER, _LETTER, _STRETCHED.pattern)
)
_SPACED = re.compile(
    rb"(?<!\S)[%b]*((?:(?:%b|[0-9@$!|+]) +){3,}(?:%b|[0-9@$!|+]))(?=[%b$!]*(?!\S))"
    % (re.escape(_EDGE), _LETTER, _LETTER, re.escape(_EDGE))
)


def trigram_counts(texts: DataFrame) -> np.ndarray:
    """Counts of three successive symbols over every text of the column ``text``, as a cube.

    Tasks count whole texts; what reaches the driver is one number for each possible trigram.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                data = np.frombuffer(f" {text} ".encode(), np.uint8)
                for i in range(0, len(data), BYTES_AT_ONCE):
                    s = _CLASS[data[i : i + BYTES_AT_ONCE + 2]]
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    found = texts.mapInPandas(counted, "trigram int, n bigint").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    cube = np.zeros(SYMBOLS**3, np.int64)
    cube[found["trigram"].to_numpy()] = found["n"].to_numpy()
    return cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def word_counts(texts: DataFrame) -> dict[str, int]:
    """How often the most frequent words occur in the column ``text``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(text.encode().lower().translate(_NO_PUNCTUATION).split())
                if len(seen) > WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": [*seen], "n": [*seen.values()]})
                    seen.clear()
        yield pd.DataFrame({"word": [*seen], "n": [*seen.values()]})

    counts = (
        texts.select("text")
        .mapInPandas(counted, "word binary, n bigint")
        .select(F.col("word").cast("string").alias("word"), "n")
        .where(F.col("word").rlike(r"^\p{L}{1,%d}$" % LONGEST_WORD))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_COUNT)
        .orderBy(F.desc("n"), "word")
        .limit(MAX_WORDS)
    )
    return {row.word: row.n for row in counts.collect()}


@lru_cache(10_000)
def _symbols(char: str) -> list[int]:
    """Symbols of the language model for a character."""
    return _CLASS[list(char.encode())].tolist()


class Restorer:
    """Finds the most likely plain spelling of disguised words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        """``counts`` of trigrams, and of known ``words``, by which letter-spaced text is divided."""
        smooth = counts + 0.1
        self._cost = (-np.log(smooth / smooth.sum(axis=2, keepdims=True))).tolist()
        total = sum((words or {}).values())
        self._words = {word: math.log(total / n) for word, n in (words or {}).items()}
        self.restore = lru_cache(100_000)(self._restore)
        self.divide = lru_cache(10_000)(self._divide)

    def __reduce__(self):
        return _restorer, (self._cost, self._words)

    def _restore(self, token: bytes, shorten: bool = True) -> bytes:
        """Viterbi search over the lattice of readings of a token; a state is the last two symbols.

        With ``shorten``, signs may stand for nothing and repeated letters for one.
        """
        states = {(0, 0): (0.0, None)}
        previous = ""
        for char in token.decode():
            plain = "a" <= char <= "z" or char > "\x7f"
            if plain:
                readings, skip = {char: 0.0}, REPEAT if shorten and char == previous else None
            else:
                readings, skip = LEET.get(char, {}), DROP if shorten else None
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in states.items():
                options = [] if skip is None else [((a, b), cost + skip, path)]
                for reading, extra in readings.items():
                    state, new_cost = (a, b), cost + extra
                    for symbol in _symbols(reading):
                        new_cost += self._cost[state[0]][state[1]][symbol]
                        state = state[1], symbol
                    options.append((state, new_cost, (reading, path)))
                for state, new_cost, new_path in options:
                    if state not in following or new_cost < following[state][0]:
                        following[state] = (new_cost, new_path)
            states, previous = following, char
        _, path = min(((cost + self._cost[a][b][0], path) for (a, b), (cost, path) in states.items()), key=lambda x: x[0])
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters)).encode()

    def _divide(self, spaced: bytes) -> list[bytes]:
        """Viterbi search for the words of a letter-spaced run; a state is the end of the last word."""
        run = spaced.replace(b" ", b"")
        stretched = _STRETCHED.search(run) is not None
        letters = (self.restore(run, stretched) if stretched or _SIGN.search(run) else run).decode()
        best = [(0.0, 0)] + [(np.inf, 0)] * len(letters)
        for start in range(len(letters)):
            a, b, spelled = 0, 0, best[start][0] + NEW_WORD
            for end in range(start + 1, min(start + LONGEST_WORD, len(letters)) + 1):
                for symbol in _symbols(letters[end - 1]):
                    spelled += self._cost[a][b][symbol]
                    a, b = b, symbol
                known = self._words.get(letters[start:end], np.inf)
                best[end] = min(best[end], (min(best[start][0] + known, spelled + self._cost[a][b][0]), start))
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end].encode())
            end = best[end][1]
        return words

    def words(self, text: str | None) -> set[bytes]:
        """The distinct words of a text, A-Z lower-cased, edge punctuation removed, disguises undone."""
        data = (text or "").encode().lower()
        found = set()
        for token in set(data.split()):
            if not token.isalpha():
                token = token.rstrip(_EDGE + b"$!").lstrip(_EDGE)
            if _DISGUISED.search(token):
                token = self.restore(token)
            found.add(token)
        for match in _SPACED.finditer(data):
            found.update(self.divide(match[1]))
        found.discard(b"")
        return found


def _restorer(cost: list, words: dict[str, float]) -> Restorer:
    made = Restorer(np.ones((1, 1, 1)))
    made._cost, made._words = cost, words
    return made
