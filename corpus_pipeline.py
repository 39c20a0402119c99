"""From raw documents to a training mix, in five stages that can each be run on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.decontamination import without_benchmark_items
from inkwell.llm.exact_dedup import without_exact_duplicates
from inkwell.llm.mixing import mix_sources
from inkwell.llm.queries import toxicity_model
from inkwell.llm.shared import text_table
from inkwell.sources.tables import written
from inkwell.llm.simhash import without_near_duplicates
from inkwell.llm.toxicity import THRESHOLD, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity_model(docs, text_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, text_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that enter the mix, with the number of ``copies`` to train on."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage is written and read by the next."""
    docs = text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
