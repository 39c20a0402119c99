"""The text operators applied to whole tables of a folder, one function for each query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import (
    decontamination,
    exact_dedup,
    language,
    licence_scan,
    main_text,
    mixing,
    phrases,
    repeated_spans,
    simhash,
    toxicity,
    url_filter,
    vector_codes,
)
from inkwell.llm.shared import text_table
from inkwell.sources.tables import written

#: Rules that judge urls before the block list does.
URL_RULES = (
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
)
#: Host labels of advertising, gambling, adult and spam sites; hosts that have one are listed.
BLOCKED_LABELS = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = text_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the mix of sources."""
    mixed = mixing.mix_sources(text_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another document, or the same, has before."""
    return repeated_spans.remove_repeated_spans(text_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_benchmark_items(
        text_table(spark, folder, "documents"), text_table(spark, folder, "benchmark")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of each page is allowed or blocked."""
    listed = F.arrays_overlap(F.split("host", r"\."), F.array(*map(F.lit, BLOCKED_LABELS)))
    return url_filter.judge_urls(text_table(spark, folder, "pages"), URL_RULES, listed)


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return licence_scan.scan_licences(text_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays."""
    return exact_dedup.exact_duplicates(text_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(text_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(id_column: str = "doc_id", folds: int = 3, fold: int = 1):
    """Is the document kept from learning, to measure the classifier on?"""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)) == fold


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labels that are not held out."""
    return toxicity.fit_toxicity(documents, labels.where(~held_out()).select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = text_table(spark, folder, "documents")
    model = toxicity_model(documents, text_table(spark, folder, "labels"))
    return documents.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, with the error that they bring to each vector and label."""
    found, codebooks = vector_codes.compress(text_table(spark, folder, "embeddings"))
    coded = written(found)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return phrases.collocations(text_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language that each document is written in."""
    documents = text_table(spark, folder, "documents")
    kept_back = F.coalesce(held_out(folds=4, fold=2), F.lit(False))
    model = language.fit_languages(documents.where(~kept_back))
    found = documents.select(
        "doc_id", kept_back.alias("held_out"), language.language(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
