"""Collocations: phrases whose words come together far more often than their parts come alone.

Phrases are counted in two steps.  First, candidates are found level by level: a phrase can only be
frequent if its parts are, and if all phrases that share its hash bucket are together.  Bucket totals are
never too low, so no frequent phrase is lost.  Then every task lays out the candidates that its texts have as
double-array tries of bounded size and walks them from all word starts at once; the sums of these counts decide.
Only the bit set of the buckets passes through the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.double_array import NEWLINE, SPACE, DoubleArrayTrie
from inkwell.sources.tables import written

#: Words of the longest phrase.
LONGEST = 4
#: Text that is worked on at a time, in bytes; a longer piece between two punctuation marks stays whole.
BLOCK = 1 << 20
#: Hashes, and counted phrases, of a task that are combined before they are passed on.
HASHES_AT_ONCE, PHRASES_AT_ONCE = 1 << 20, 1 << 19
#: Bytes of the phrases in one trie, and of the texts that a task holds to be counted with it, about.
TRIE_BYTES, HELD_BYTES = 2 << 20, 8 << 20
#: Hash buckets, as a power of two: at least and at most.
FEWEST_BITS, MOST_BITS = 20, 30
#: Documents that a task reads, and counts that it passes on, together; documents can be long.
TEXTS_AT_ONCE, COUNTS_AT_ONCE = 1_000, 1 << 15
#: Language of documents that state none.
UNKNOWN = "und"

_CLASSES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Each language with some of its text, as bytes: A-Z lower-cased, one newline or more between pieces
    and one space between words.  ``batches`` have the columns ``lang`` and ``text``."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for language, document in zip(batch.column("lang"), batch.column("text")):
            language, text = language.as_py(), (document.as_py() or "").encode().lower().translate(_CLASSES) + b"\n"
            start = 0
            while start < len(text):
                end = text.index(b"\n", min(start + BLOCK, len(text)) - 1) + 1
                held.setdefault(language, []).append(text[start:end])
                sizes[language] = sizes.get(language, 0) + end - start
                start = end
                if sizes[language] >= BLOCK:
                    sizes[language] = 0
                    yield language, _single_spaced(held.pop(language))
        for language, texts in held.items():
            yield language, _single_spaced(texts)


def _single_spaced(texts: list[bytes]) -> np.ndarray:
    found = np.frombuffer(b"\n" + b"".join(texts), np.uint8)
    before = np.r_[np.uint8(NEWLINE), found[:-1]]
    return found[(found != SPACE) | ((before != SPACE) & (before != NEWLINE))]


def word_spans(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words follow it within its piece (LONGEST at most)."""
    inside = (block != SPACE) & (block != NEWLINE)
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # Words of a piece are one space apart.
    joined = np.r_[(starts[1:] == ends[:-1] + 1) & (block[ends[:-1]] == SPACE), np.zeros(LONGEST, bool)]
    follow = np.zeros(len(starts), np.int64)
    reaches = np.ones(len(starts), bool)
    for k in range(LONGEST):
        reaches = reaches & joined[k : k + len(starts)]
        follow += reaches
    return starts, ends, follow


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, at least for a block; kept for the next block."""
    if not _kept or len(_kept[0][0]) < count:
        steps = np.full(max(count, 2 * BLOCK), _STEP, np.uint64)
        back = np.full(len(steps), pow(_STEP, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _kept[:] = [(np.multiply.accumulate(steps), np.multiply.accumulate(back))]
    return _kept[0]


_kept: list[tuple[np.ndarray, np.ndarray]] = []


class Phrases:
    """The phrases of a block that may be frequent, with hash buckets over their bytes."""

    def __init__(self, block: np.ndarray, language: str, bits: int):
        self.starts, self.ends, self.follow = word_spans(block)
        power, self.back = _powers(len(block) + 1)
        terms = (block + np.uint64(1)) * power[: len(block)]
        self.sums = np.r_[np.uint64(0), np.cumsum(terms, dtype=np.uint64)]
        self.salt, self.bits = np.uint64(zlib.crc32(language.encode())), np.uint64(64 - bits)

    def buckets(self, first: np.ndarray, words: int) -> np.ndarray:
        """Buckets of the phrases of so many words that start at the ``first`` words."""
        start = self.starts[first]
        mixed = (self.sums[self.ends[first + words - 1]] - self.sums[start]) * self.back[start] + self.salt
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) >> self.bits).astype(np.int64)

    def promising(self, heavy: np.ndarray | None, known: int) -> Iterator[tuple[int, np.ndarray]]:
        """For two words and more: the first words of phrases whose parts are all promising.

        Phrases of up to ``known`` words must be in a ``heavy`` bucket as well.
        """
        flags = np.ones(len(self.starts), bool)
        for words in range(2, LONGEST + 1):
            flags = flags & np.r_[flags[1:], False] & (self.follow >= words - 1)
            first = np.flatnonzero(flags)
            if words <= known:
                bucket = self.buckets(first, words)
                first = first[heavy[bucket >> 6] >> (bucket & 63) & 1 > 0]
                flags = np.zeros(len(flags), bool)
                flags[first] = True
            yield words, first


def _counted(buckets: list[np.ndarray]) -> pa.RecordBatch:
    found = np.unique(np.concatenate(buckets), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["bucket", "n"])


def _totals(language: str, counts: Counter[bytes]) -> pa.RecordBatch:
    names = pa.array(counts.keys(), pa.binary()).cast(pa.string())
    languages = pa.array([language], pa.string()).take(pa.array(np.zeros(len(counts), np.int64)))
    return pa.RecordBatch.from_arrays([languages, names, pa.array(counts.values(), pa.int64())], ["lang", "phrase", "f"])


def _heavy_buckets(texts: DataFrame, bits: int, least: int, heavy: np.ndarray | None, lengths: range) -> np.ndarray:
    """Bit set of the buckets that hold at least so many phrases of the given numbers of words.

    Shorter phrases are in the buckets of ``heavy``, which stay in the set.
    """
    sent = texts.sparkSession.sparkContext.broadcast(heavy)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for language, block in blocks(batches):
            phrases = Phrases(block, language, bits)
            for words, first in phrases.promising(sent.value, lengths.start - 1):
                if words in lengths:
                    held.append(phrases.buckets(first, words))
                    size += len(first)
            if size > HASHES_AT_ONCE:
                yield _counted(held)
                held, size = [], 0
        if size:
            yield _counted(held)

    rows = (
        texts.mapInArrow(counted, "bucket bigint, n bigint")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .groupBy(F.shiftright("bucket", 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bucket & 63 AS INT))")).alias("word"))
        .toArrow()
    )
    sent.destroy()
    found = np.zeros(1 << (bits - 6), np.int64) if heavy is None else heavy
    for batch in rows.to_batches():
        found[batch.column("place").to_numpy()] |= batch.column("word").to_numpy()
    return found


class Tally:
    """Counts the promising phrases, and all words, of the texts of one task."""

    def __init__(self):
        self.counts: dict[str, Counter[bytes]] = {}
        self._release()

    def _release(self) -> None:
        self.held: dict[str, list[np.ndarray]] = {}
        self.keys: dict[str, set[bytes]] = {}
        self.held_bytes = self.key_bytes = 0

    def add(self, language: str, block: np.ndarray, phrases: Phrases, heavy: np.ndarray) -> None:
        text, starts, ends = block.tobytes(), phrases.starts.tolist(), phrases.ends.tolist()
        found = set(text.split())
        for words, first in phrases.promising(heavy, LONGEST):
            found.update(text[starts[i] : ends[i + words - 1]] for i in first.tolist())
        known = self.keys.setdefault(language, set())
        found -= known
        known |= found
        self.key_bytes += sum(map(len, found))
        self.held.setdefault(language, []).append(block)
        self.held_bytes += len(block)
        self.counts.setdefault(language, Counter())[b""] += len(starts)
        if self.key_bytes > TRIE_BYTES or self.held_bytes > HELD_BYTES:
            self.count()

    def count(self) -> None:
        """Walk the texts held so far; they are let go then."""
        for language, texts in self.held.items():
            names = sorted(self.keys.pop(language))
            trie = DoubleArrayTrie(names)
            total = sum(trie.count(block, word_spans(block)[0]) for block in texts)
            self.counts[language].update(dict(zip(names, total.tolist())))
        self._release()

    def drained(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        """The counts so far, if there are more than ``least``; counting starts anew."""
        if sum(map(len, self.counts.values())) > least:
            for language, counts in self.counts.items():
                rows = _totals(language, counts)
                yield from (rows.slice(i, COUNTS_AT_ONCE) for i in range(0, len(rows), COUNTS_AT_ONCE))
            self.counts = {language: Counter() for language in self.held}


def _counts(texts: DataFrame, bits: int, heavy: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and exact number ``f`` of occurrences of all promising phrases and all words.

    The row of each language with an empty phrase has the number of all words.
    """
    context = texts.sparkSession.sparkContext
    sent = context.broadcast(heavy)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for language, block in blocks(batches):
            tally.add(language, block, Phrases(block, language, bits), sent.value)
            yield from tally.drained(PHRASES_AT_ONCE)
        tally.count()
        yield from tally.drained()

    # Every task passes on each of its phrases once, so one task for each core passes on the fewest.
    rows = texts.coalesce(context.defaultParallelism).mapInArrow(counted, "lang string, phrase string, f bigint")
    return rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def phrase_counts(
    documents: DataFrame, least: int, text_column: str = "text", language_column: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to four words that occur ``least`` times or more in a language.

    Returned are ``lang``, ``phrase``, ``f`` (with the words of such phrases), and ``lang``, ``n``, the
    number of all words.
    """
    texts = documents.select(
        F.coalesce(language_column, F.lit(UNKNOWN)).alias("lang"), F.col(text_column).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word has about six bytes.  Rare phrases fill a bucket to a quarter of ``least`` at most, on average,
    # so that few of them pass for frequent.
    bits = min(max((4 * size // (6 * max(least, 1))).bit_length(), FEWEST_BITS), MOST_BITS)
    conf, setting = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(setting)
    conf.set(setting, str(TEXTS_AT_ONCE))
    try:
        heavy = _heavy_buckets(texts, bits, least, None, range(2, 3))
        heavy = _heavy_buckets(texts, bits, least, heavy, range(3, LONGEST + 1))
        counts = written(_counts(texts, bits, heavy).where((F.col("f") >= least) | (F.col("phrase") == "")))
    finally:
        conf.set(setting, usual)
    return counts.where("phrase != ''"), counts.where("phrase = ''").select("lang", F.col("f").alias("n"))


def collocations(
    documents: DataFrame,
    least: int = 30,
    top: int = 2000,
    inside: int = 80,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to four words with no punctuation or line break between them and occurs ``a`` >=
    ``least`` times.  Cut in two, its parts occur ``l`` and ``r`` times, which gives the score
    2,000,000 a / (l + r), rounded down: a million if the parts never come without each other.  Of the
    cuts the one with the lowest score counts, the first of equal ones.  Phrases that mostly (``inside``
    percent) occur within one longer phrase are left out.  ``n`` is the number of words of the language.
    A-Z is lower-cased.  NULL texts have no words, and documents without a language share ``und``.
    """
    counts, totals = phrase_counts(documents, least, text_column, language_column)
    frequent = counts.where(F.col("f") >= least).withColumn("words", F.split("phrase", " "))
    phrases = frequent.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "f", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    # Parts of frequent phrases are frequent, so they are counted too.
    count_of = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    judged = (
        cuts.join(count_of("left", "l"), ["lang", "left"])
        .join(count_of("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(20,0)) * a DIV (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )

    # Every shorter phrase within a longer one, with the count of the most frequent such.
    length = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    within = (
        phrases.where(F.size("words") > 2)
        .select("lang", "f", "words", length)
        .select("lang", "f", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
        .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("f").alias("longer"))
    )
    covered = F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * inside, F.lit(False))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        judged.join(within, ["lang", "phrase"], "left")
        .where(~covered)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
