"""Vectors as short codes: product quantisation in whole numbers, with distances read from tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.sources.tables import written

#: Steps of one unit into which components are rounded down.
SCALE = 4096
#: Components of this size or more are left out, so that squared distances stay exact.
LARGEST = 2**16
#: Vectors that are compared at a time.
AT_ONCE = 16_384


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number vectors to each entry: one row per vector.

    Every dimension has a dictionary of the distinct values in it.  The squared difference of each of
    them to every entry is tabulated once, and a vector gathers and adds the rows of its values.
    """
    total = np.zeros((len(vectors), len(entries)), np.int64)
    for values, entry in zip(vectors.T, entries.T):
        dictionary, codes = np.unique(values, return_inverse=True)
        total += ((dictionary[:, None] - entry) ** 2)[codes]
    return total


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for every vector and part (ties to the lower), and the summed distances.

    ``codebooks`` has the axes part, entry and position within the part.
    """
    parts, _, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    error = np.zeros(len(vectors), np.int64)
    for part, entries in enumerate(codebooks):
        apart = distances(vectors[:, part * width : (part + 1) * width], entries)
        codes[:, part] = apart.argmin(axis=1)
        error += apart.min(axis=1)
    return codes, error


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch in slices, each with its vectors as rows of an array."""
    for start in range(0, batch.num_rows, AT_ONCE):
        block = batch.slice(start, AT_ONCE)
        values = block.column("vector").flatten().to_numpy(zero_copy_only=False)
        yield block, values.astype(np.int64).reshape(block.num_rows, -1)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts that it is nearest to."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width), np.int64)
        counts = np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, rows in _blocks(batch):
                codes, _ = assign(rows, codebooks)
                for part in range(parts):
                    counts[part] += np.bincount(codes[:, part], minlength=entries)
                    np.add.at(sums[part], codes[:, part], rows[:, part * width : (part + 1) * width])
        places = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(sums.ravel()), pa.array(counts.ravel().repeat(width))], ["place", "total", "n"]
        )

    # A task yields one row for each number of the codebooks.  Decimals do not overflow.
    rows = (
        vectors.select("vector").mapInArrow(summed, "place int, total bigint, n bigint")
        .groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .where("n > 0")
        .collect()
    )
    moved = codebooks.copy().ravel()
    for place, total, n in rows:
        moved[place] = int(total) // n
    return moved.reshape(codebooks.shape)


def whole_vectors(embeddings: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` with whole numbers, of every vector that can be coded.

    Left out are vectors that are NULL or empty, that hold a NULL, a NaN, an infinite or a very large
    component, or that are not as long as the vector with the smallest id.
    """
    vector = F.col(vector_column)
    # NaN counts as larger than any number.
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = embeddings.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.when(sound, whole).alias("vector")
    ).where("vector IS NOT NULL")
    length = kept.agg(F.min_by(F.size("vector"), F.struct(F.col("id").isNull(), "id", "vector"))).first()[0]
    return kept.where(F.size("vector") == F.lit(length))


def compress(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest codebook entry of each of its equal ``parts``.

    Returned are the rows ``id``, ``label``, ``codes`` (entry numbers in part order) and ``error`` (squared
    distances summed over the parts), and the codebooks.  These start from the vectors with the smallest
    ids and are moved to the means of their parts ``rounds`` times.  All arithmetic is in whole numbers,
    so the result does not depend on how rows are spread.  With fewer vectors than ``entries`` the
    codebooks are shorter; without vectors they are empty.  Repeated ids are coded like any others.
    """
    vectors = written(whole_vectors(embeddings, id_column, vector_column, label_column))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        nothing = vectors.select("id", "label", F.col("vector").alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return nothing, np.zeros((parts, 0, 0), np.int64)
    if len(first[0].vector) % parts:
        raise ValueError(f"vectors of {len(first[0].vector)} components have no {parts} equal parts")
    codebooks = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in _blocks(batch):
                codes, error = assign(rows, codebooks)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * parts, pa.int32()), pa.array(codes.ravel(), pa.int32())
                )
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), block.column("label"), lists, pa.array(error)], ["id", "label", "codes", "error"]
                )

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    return vectors.mapInArrow(coded, f"id {id_type}, label {label_type}, codes array<int>, error bigint"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, joined by commas in order of part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
