"""Finding benchmark items inside documents: SimHash windows, Hamming blocks, exact similarity."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.shared import expand_texts

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprints have 8 blocks of 8 bits, and a window looks up all values within 2 bits of its own in
#: every block.  Two fingerprints that differ in at most 8 * 3 - 1 bits always meet in a block.
BLOCKS, BLOCK_RADIUS = 8, 2
MAX_DISTANCE = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Benchmark items that one pass over the documents searches for.
ITEMS_AT_ONCE = 20_000
#: Windows whose fingerprints are computed at a time.
WINDOWS_AT_ONCE = 16_384

_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
_BALL = [x for x in range(256) if x.bit_count() <= BLOCK_RADIUS]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, ASCII punctuation removed."""
    return (text or "").encode().translate(_LOWER, punctuation.encode()).split()


def _shingles(ids: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` word numbers."""
    code = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for i in range(width):
        code = (code ^ ids[i : i + len(code)]) * _MIX
        code ^= code >> np.uint64(29)
    return code


def _window_fingerprints(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each start; ``starts`` ascend without gaps."""
    part = codes[starts[0] : starts[-1] + length]
    bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    counts = sums[length:] - sums[:-length]
    return np.packbits(counts * 2 > length, axis=1, bitorder="little")


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    return (a & b).total() / ((a | b).total() or 1)


class ItemIndex:
    """Benchmark items by shingle and by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.word_ids: dict[bytes, int] = {}
        self.ids: list[int] = []
        self.shingles: list[Counter] = []
        self.fingerprints: list[np.ndarray] = []
        self.sizes: dict[tuple[int, int], dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        holders: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words], np.uint64)
            width = min(SHINGLE_WORDS, len(ids))
            codes = _shingles(ids, width)
            mark = _window_fingerprints(codes, np.zeros(1, int), len(codes))[0]
            number = len(self.ids)
            self.ids.append(item_id)
            self.shingles.append(Counter(codes.tolist()))
            self.fingerprints.append(mark)
            for block, value in enumerate(mark.tolist()):
                self.sizes[width, len(ids)][block, value].append(number)
            for code in codes.tolist():
                holders[width][code].add(len(ids))
        self.sizes = {k: dict(v) for k, v in self.sizes.items()}
        self.holders = {width: dict(v) for width, v in holders.items()}
        self.codes = {width: np.sort(np.fromiter(v, np.uint64, len(v))) for width, v in self.holders.items()}

    def find(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """Items that the text holds: item id, similarity, first word and number of words of the best window.

        Only windows around a shingle of some item are looked at: others share nothing with any item.
        """
        words = words_of(text)
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.uint64, len(words))
        best: dict[int, tuple[float, int, int]] = {}
        for width, known in self.codes.items():
            whole = np.convolve(ids > 0, np.ones(width, int), "valid") == width if len(ids) >= width else np.zeros(0, bool)
            if not whole.any():
                continue
            codes = _shingles(ids, width)
            near = np.searchsorted(known, codes).clip(max=len(known) - 1)
            starts = defaultdict(set)
            for at in np.flatnonzero(whole & (known[near] == codes)).tolist():
                for size in self.holders[width][int(codes[at])]:
                    starts[size].update(range(max(0, at - size + width), min(at, max(0, len(ids) - size)) + 1))
            for size, places in starts.items():
                self._search(codes, width, size, min(size, len(ids)), np.array(sorted(places)), best)
        return [(self.ids[i], *found) for i, found in sorted(best.items())]

    def _search(self, codes, width, size, length, places, best) -> None:
        """Compare the windows at ``places`` with the items of one size."""
        table = self.sizes[width, size]
        shingles = length - width + 1
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            for i in range(0, len(run), WINDOWS_AT_ONCE):
                some = run[i : i + WINDOWS_AT_ONCE]
                for start, mark in zip(some.tolist(), _window_fingerprints(codes, some, shingles)):
                    blocks = enumerate(mark.tolist())
                    met = {n for b, value in blocks for flips in _BALL for n in table.get((b, value ^ flips), ())}
                    near = [n for n in met if np.bitwise_count(mark ^ self.fingerprints[n]).sum() <= MAX_DISTANCE]
                    window = Counter(codes[start : start + shingles].tolist()) if near else None
                    for n in near:
                        alike = similarity(window, self.shingles[n])
                        if alike >= MIN_SIMILARITY and alike > best.get(n, (0,))[0]:
                            best[n] = (alike, start, length)


def _indexes(benchmark: DataFrame, item_column: str, text_column: str) -> list[ItemIndex]:
    """Indexes of blocks of the benchmark, each of bounded size."""
    items = benchmark.select(F.col(item_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    return [ItemIndex([tuple(r) for r in items.where(block == b).collect()]) for b in range(blocks)]


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: the id, ``item_id``, ``similarity``, ``first_word``, ``n_words``.

    One row per document and item, for the most similar window of the item's size.  An item counts as
    found if the weighted similarity of five-word shingles is 0.8 or more.  An item with fewer words is
    one shingle.  Items without words are never found; documents without items are not returned.
    """
    rows = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    fields = "item_id bigint, similarity double, first_word int, n_words int"
    parts = [expand_texts(rows, index.find, fields) for index in _indexes(benchmark, item_column, item_text_column)]
    return reduce(DataFrame.union, parts or [expand_texts(rows.limit(0), lambda _: [], fields)])


def without_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for index in _indexes(benchmark, item_column, item_text_column):
        clean = F.pandas_udf(lambda text, find=index.find: pd.Series([not find(t) for t in text], dtype=bool), "boolean")
        documents = documents.where(clean(text_column))
    return documents
