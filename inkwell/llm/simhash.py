"""SimHash near-duplicates by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from inkwell.operators.components import connected_components
from inkwell.sources.tables import written

#: Groups of up to this many fingerprints are compared side by side, larger ones by search.
SMALL_GROUP = 64
#: Fingerprints that share a segment before the table keys around it are divided further.
CROWD = 10_000
#: Distinct fingerprints up to which three segments compare less than two.
THREE_SEGMENTS = 200_000_000
#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer.

    Words are split at ASCII white space and A-Z is lower-cased.  A bit is set if more than half of
    the shingles' hashes (XXH64, seed 42) have it.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        some = hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprint_udf(shingle_words: int):
    @F.pandas_udf("bigint")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    return of


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every document."""
    return documents.select(F.col(id_column).alias("id"), _fingerprint_udf(shingle_words)(text_column).alias("fingerprint"))


def _pieces(bits: str, width: int, count: int) -> list[tuple[str, int]]:
    """SQL for each of ``count`` pieces of the low ``width`` bits of an expression, and its width."""
    ends = [round(width * i / count) for i in range(count + 1)]
    return [
        (f"(shiftrightunsigned({bits}, {low}) & {(1 << (high - low)) - 1}L)", high - low)
        for low, high in zip(ends, ends[1:])
    ]


def segment_keys(max_distance: int, segments: int) -> list[str]:
    """SQL for the table keys of a fingerprint in each segment: an array with a small Hamming ball.

    If two fingerprints differ in at most d bits, one of m segments differs in few: the radii need to
    add up to d - m + 1 only.  They are dealt out from the first segment on, so three segments and
    three bits take one ball of radius 1 and two exact segments.
    """
    spare = max(0, max_distance - segments + 1)
    keys = []
    for i, (part, width) in enumerate(_pieces("fingerprint", 64, segments)):
        radius = spare // segments + (i < spare % segments)
        flips = {0}
        for _ in range(radius):
            flips |= {x ^ (1 << bit) for x in flips for bit in range(width)}
        balls = ", ".join(f"struct({i} AS segment, {part} ^ {x}L AS value)" for x in sorted(flips))
        keys.append(f"array({balls})")
    return keys


def _outer_pieces(max_distance: int, segments: int) -> str:
    """SQL for the bits outside a key's segment, cut so that close fingerprints agree in a piece.

    Fingerprints that differ in at most d bits differ in at most d of d + 1 pieces.
    """
    cases, end = [], 0
    for i, (_, width) in enumerate(_pieces("fingerprint", 64, segments)):
        end += width
        turned = f"(shiftrightunsigned(fingerprint, {end % 64}) | shiftleft(fingerprint, {-end % 64}))"
        pieces = ", ".join(
            f"struct({j} AS piece, {part} AS bits)"
            for j, (part, _) in enumerate(_pieces(turned, 64 - width, max_distance + 1))
        )
        cases.append(f"WHEN {i} THEN array({pieces})")
    return f"CASE segment {' '.join(cases)} END"


def _crowded_keys(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Table keys near a segment value that more than ``CROWD`` fingerprints have: ``segment``, ``value``."""
    own = F.array(*[F.expr(f"{ball}[0]") for ball in keys])  # the first of a ball is the value itself
    crowds = (
        distinct.select("fingerprint", F.explode(own).alias("own"))
        .groupBy("own")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("fingerprint"))
        .where(F.col("n") > CROWD)
    )
    around = crowds.select("own", F.explode(F.expr(f"flatten(array({', '.join(keys)}))")).alias("key"))
    return around.where("key.segment = own.segment").select("key.*").distinct()


def near_links(distinct: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Links that join all fingerprints within ``max_distance`` bits of each other: ``a``, ``b``.

    ``distinct`` has one row per fingerprint with its ``node``.  Fingerprints that meet under a table
    key are compared in full.  Under a crowded key they need to agree in a piece of their other bits as
    well, so that many tasks share its fingerprints.  A group of m fingerprints yields at most m - 1
    links, which connect what its pairs connect.
    """
    keys = segment_keys(max_distance, segments)
    # Written, so that its size is known: while it is small, the join moves no table keys.
    crowded = written(_crowded_keys(distinct, keys).withColumn("crowded", F.lit(True)))
    whole = "array(struct(-1 AS piece, 0L AS bits))"
    met = (
        distinct.withColumn("key", F.explode(F.expr(f"flatten(array({', '.join(keys)}))")))
        .select("key.*", "fingerprint", "node")
        .join(crowded, ["segment", "value"], "left")
        .withColumn("part", F.explode(F.expr(f"IF(crowded, {_outer_pieces(max_distance, segments)}, {whole})")))
        # Keys that share a hash by chance are compared needlessly, which does no harm.
        .select(F.xxhash64("segment", "value", "part").alias("key"), "fingerprint", "node")
        .repartition("key")
        .sortWithinPartitions("key", "node")
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, bits, node in _whole_groups(batches):
            a, b = _group_links(key, bits, max_distance)
            yield pd.DataFrame({"a": node[a], "b": node[b]})

    return met.mapInPandas(linked, "a bigint, b bigint")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The sorted rows, cut so that no key is split between two pieces."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if batch.empty:
            continue
        key = batch["key"].to_numpy()
        rows = (key, batch["fingerprint"].to_numpy().view(np.uint64), batch["node"].to_numpy())
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if held and held[-1][0][-1] != key[0]:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        if cut:
            held.append(tuple(x[:cut] for x in rows))
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        held.append(tuple(x[cut:] for x in rows))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _group_links(key: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (a, b) of links within the groups of equal keys."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    root = np.arange(len(key))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    pairs = []
    for apart in range(1, min(SMALL_GROUP, int(sizes.max()))):
        at = np.flatnonzero((key[apart:] == key[:-apart]) & small[apart:])
        if not len(at):
            break
        pairs.append(at[np.bitwise_count(bits[at] ^ bits[at + apart]) <= most])
        pairs[-1] = np.stack([pairs[-1], pairs[-1] + apart])
    if pairs:
        low, high = np.concatenate(pairs, axis=1)
        while True:
            least = np.minimum(root[low], root[high])
            if np.array_equal(least, root[low]) and np.array_equal(least, root[high]):
                break
            np.minimum.at(root, low, least)
            np.minimum.at(root, high, least)
            root = root[root]
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        left = np.arange(start, start + size)
        while len(left):
            first, left, waiting = left[0], left[1:], [left[0]]
            while waiting and len(left):
                near = np.bitwise_count(bits[left] ^ bits[waiting.pop()]) <= most
                root[left[near]] = first
                waiting += left[near].tolist()
                left = left[~near]
    linked = np.flatnonzero(root != np.arange(len(key)))
    return linked, root[linked]


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int | None = None,
) -> DataFrame:
    """Component of every document: the id, ``fingerprint`` (bigint) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits; a component's id
    is the smallest id that links reach.  Equal fingerprints are combined first, so a group of copies
    counts once.  ``segments`` trades table rows against chance meetings, with the same result; unless it
    is given, it follows the number of distinct fingerprints.  Documents without an id belong to the
    component of their fingerprint but link no others.  An id that several texts share links none of them.
    """
    marked = written(fingerprints(documents, id_column, text_column, shingle_words))
    distinct = written(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    if segments is None:
        segments = 3 if distinct.count() <= THREE_SEGMENTS else 2
    nodes = distinct.where(F.col("least").isNotNull()).select("fingerprint", F.col("fingerprint").alias("node"))
    linked = connected_components(near_links(nodes, max_distance, segments)).withColumnRenamed("node", "fingerprint")
    least = distinct.join(linked, "fingerprint").groupBy("component").agg(F.min("least").alias("component_id"))
    found = distinct.join(linked.join(least, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def without_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Only the ids of documents that go are joined to the texts.  Documents without an id stay, and so do
    all that share a component's smallest id.  Where texts that go share their id with others that stay,
    they are told apart by their fingerprints.
    """
    found = written(near_duplicates(documents, id_column, text_column, shingle_words, max_distance))
    found = found.select(F.col(id_column).alias("_id"), F.col("fingerprint").alias("_fingerprint"), "component_id")
    goes = F.col("_id") != F.col("component_id")
    gone = found.where(goes).select("_id", "_fingerprint").distinct()
    shared = found.where(~goes).join(gone.select("_id"), "_id", "left_semi").select("_id").distinct()

    same_id = F.col(id_column) == F.col("_id")
    fingerprint_of = _fingerprint_udf(shingle_words)(text_column)
    told_apart = documents.join(shared, same_id, "left_semi").join(
        gone, same_id & (fingerprint_of == F.col("_fingerprint")), "left_anti"
    )
    return documents.join(gone, same_id, "left_anti").unionByName(told_apart)
