"""Reading landed and stored tables with their declared schemas."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkwell.sources.schemas import DECLARED


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema; the Parquet scan prunes columns and pushes filters."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Page bodies are large JSON documents parsed one row at a time; a landing of
    few large files would otherwise be parsed by a handful of tasks.  Scans that
    already have enough partitions are left alone, so large inputs never pay for
    an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A DataFrame without rows, for which no Python worker has to start."""
    return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in schema])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty table, used on a first run when nothing is stored yet."""
    return no_rows(spark, DECLARED[name])


def shared_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint folder for this run's outputs.

    The location comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a new folder under the system temporary directory.
    The folder is also registered as the checkpoint folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="inkwell-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    path = f"{root.rstrip('/')}/inkwell-{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read from there.

    What follows starts from the files, so losing an executor repeats none of the work before.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
