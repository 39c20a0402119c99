"""Exact duplicates through an extendible-hash index kept in shared files.

Every distinct text is one entry of the index.  Its slot is a 64-bit hash of the text; a directory
maps the leading bits of a slot to a bucket, and a bucket with too many entries is split by one more
bit.  Texts that share a slot are chained and told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.shared import lower_ascii
from inkwell.sources.tables import written

#: Entries a bucket may hold before it is split.
BUCKET_ENTRIES = 16_384
#: Splits looked ahead beyond the depth at which buckets would be full on average.
SPLIT_BITS = 6


def build_index(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """The index: one row per distinct text, in shared files ordered by slot.

    Columns: ``slot``, ``text_sha256``, ``keep_id`` (largest id with that text, NULL if it has none),
    ``group_size``, ``chain`` (place among the texts of the slot, 1 unless hashes collide), ``depth``
    and ``bucket`` (leading bits of the slot that choose the bucket, and their value).

    Copies are combined before the shuffle, by the whole text, so a text that fills a third of the
    table is one row from each task.  Texts are equal when they are identical after lower-casing A-Z;
    NULL counts as empty.  An empty table gives an empty index.
    """
    text = lower_ascii(F.col(text_column))
    entries = (
        documents.select(F.col(id_column).alias("id"), text.alias("text"))
        .groupBy(F.xxhash64("text").alias("slot"), "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("slot", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries = written(entries)
    n_entries = entries.count()
    start = max(0, (n_entries // bucket_entries).bit_length() - 1)
    by_slot = Window.partitionBy("slot").orderBy("text_sha256")
    placed = (
        entries.repartitionByRange("slot")
        .withColumn("chain", F.row_number().over(by_slot))
        .withColumn("cell", _leading_bits(F.col("slot"), F.lit(start + SPLIT_BITS)))
        .join(_directory(entries, start, bucket_entries), "cell")
    )
    return written(placed.withColumn("bucket", _leading_bits(F.col("slot"), F.col("depth"))).drop("cell"))


def _leading_bits(slot: Column, bits: Column) -> Column:
    """Value of the ``bits`` leading bits of a slot (0 for none)."""
    high = F.call_function("shiftrightunsigned", slot, F.lit(1))
    return F.call_function("shiftrightunsigned", high, (F.lit(63) - bits).cast("int"))


def _directory(entries: DataFrame, start: int, bucket_entries: int) -> DataFrame:
    """Depth of the bucket of each cell: ``cell``, ``depth``.

    A cell is the finest part of the directory.  Its bucket is the largest part around it that holds
    at most ``bucket_entries`` entries; a cell that is still overfull keeps an overflow bucket.
    """
    finest = start + SPLIT_BITS
    cells = entries.groupBy(_leading_bits(F.col("slot"), F.lit(finest)).alias("cell")).agg(F.count("*").alias("n"))
    parts = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(finest)))).withColumn(
        "part", F.call_function("shiftrightunsigned", "cell", F.lit(finest) - F.col("depth"))
    )
    fitting = parts.groupBy("depth", "part").agg(F.sum("n").alias("held")).where(F.col("held") <= bucket_entries)
    return (
        parts.join(fitting, ["depth", "part"], "left")
        .groupBy("cell")
        .agg(F.coalesce(F.min(F.when(F.col("held").isNotNull(), F.col("depth"))), F.lit(finest)).alias("depth"))
    )


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which copy of each text stays, one row per document.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.  Of equal texts the row
    with the largest id stays; of rows that repeat this id as well, one.  Documents without an id lose
    against those with one; if no copy has an id, one of them stays.
    """
    text = lower_ascii(F.col(text_column))
    looked_up = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("slot"), F.sha2(text, 256).alias("text_sha256")
    ).join(build_index(documents, id_column, text_column), ["slot", "text_sha256"])
    repeats = looked_up.groupBy("id", "keep_id", "group_size", "text_sha256").agg(F.count("*").alias("n"))
    return repeats.withColumn("copy", F.explode(F.expr("sequence(1L, n)"))).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns."""
    columns = documents.columns
    text = lower_ascii(F.col(text_column))
    index = build_index(documents, id_column, text_column).select(
        F.struct("slot", "text_sha256", "keep_id").alias("_entry")
    )
    found = documents.withColumns({"_slot": F.xxhash64(text), "_sha256": F.sha2(text, 256)}).join(
        index,
        (F.col("_slot") == F.col("_entry.slot"))
        & (F.col("_sha256") == F.col("_entry.text_sha256"))
        & F.col(id_column).eqNullSafe(F.col("_entry.keep_id")),
    )
    return found.dropDuplicates(["_slot", "_sha256"]).select(*columns)
