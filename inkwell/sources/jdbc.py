"""Bulk export of the stored tables to a relational database chosen by JDBC URL.

BI tools often read from a relational database rather than from Parquet.  The
three tables are written with their declared columns and types, replacing
earlier contents, in parallel JDBC batches from the executors; envelopes are
then read back through the same connection so the caller can verify the copy.
Text columns are unbounded, so long raw documents survive.  Unique keys (envelope_id; envelope_id with
recipient_id; key) are declared by the target database's own DDL, which the
caller runs before the first export; the writes here then use ``truncate`` so
those definitions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.sources.schemas import DECLARED

# Key columns need a length to carry an index; all other text is written unbounded.
COLUMN_TYPES = {
    "envelopes": "envelope_id VARCHAR(100)",
    "recipients": "envelope_id VARCHAR(100), recipient_id VARCHAR(100)",
    "sync_state": "key VARCHAR(100)",
}


def export_tables(
    url: str,
    tables: dict[str, DataFrame],
    properties: dict[str, str] | None = None,
    partitions: int = 8,
) -> None:
    """Write envelopes, recipients and sync_state to the database at ``url``, replacing their rows."""
    props = dict(properties or {})
    for name in ("envelopes", "recipients", "sync_state"):
        df = tables[name].select(*DECLARED[name].fieldNames())
        (
            df.repartition(partitions)
            .write.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("createTableColumnTypes", COLUMN_TYPES[name])
            .option("truncate", "true")
            .option("batchsize", "1000")
            .options(**props)
            .mode("overwrite")
            .save()
        )


def read_back(
    spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None, partitions: int = 8
) -> DataFrame:
    """Read a table back from the database with its declared column order, in ranges of its ids."""
    options = {"url": url, **(properties or {})}
    bounds = spark.read.format("jdbc").options(**options, query=f"SELECT min(id), max(id) FROM {name}").load().first()
    if bounds[0] is not None:
        ranges = {"partitionColumn": "id", "lowerBound": bounds[0], "upperBound": bounds[1] + 1}
        options |= {**ranges, "numPartitions": partitions}
    return spark.read.format("jdbc").options(**options, dbtable=name).load().select(*DECLARED[name].fieldNames())
