"""Landed list-response pages: parsing, document scan and listing completeness.

A page body is parsed once to VARIANT (``try_parse_json``, which also rejects
truncated bodies; of a repeated key the last value counts) and once by ``from_json`` into an array of
document texts, because the JSON text of each document must keep its key order
while VARIANT sorts object keys.  Both arrays come from the same body, so they
line up by position.  Everything is a projection of one page row: the scan
never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import json_kind, truncate_to_second

ARRIVAL = ["fetched_at", "start_position", "position"]
PAGE_SIZE = 100


def parse_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``readable`` (a JSON object), ``page_ok`` (readable, envelopes an array or absent/null),
    ``docs`` (array of document variants), ``texts`` (the same documents as JSON text) and ``total``
    (the announced ``totalSetSize`` as a whole number).

    Each body is parsed once, as the only element of an array: the parser stops at the end of a
    value, so this tells a body with more text behind its object.  The parsed value and the envelopes
    member are materialised as columns before anything inspects them.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = pages.select(
        "fetched_at",
        "start_position",
        "body",
        F.try_variant_get(whole, "$", "array<variant>").alias("_parts"),
    ).select(
        "fetched_at",
        "start_position",
        "body",
        F.when(F.size("_parts") == 1, F.col("_parts")[0]).alias("_pv"),
    ).select(
        "*",
        F.variant_get("_pv", "$.envelopes", "variant").alias("_env"),
        F.variant_get("_pv", "$.totalSetSize", "variant").alias("_total"),
        (F.col("_pv").isNotNull() & F.col("body").rlike(r"(?s)^\s*\{.*\}\s*\z")).alias("readable"),
    ).select(
        "*",
        json_kind("_env").alias("_env_kind"),
        json_kind("_total").alias("_total_kind"),
    )
    is_array = F.col("readable") & (F.col("_env_kind") == "array")
    total = (
        F.when(F.col("_total_kind") == "string", F.variant_get("_total", "$", "string").try_cast("bigint"))
        .when(F.col("_total_kind") == "number", F.try_variant_get("_total", "$", "bigint"))
    )
    return parsed.select(
        "fetched_at",
        "start_position",
        "body",
        "readable",
        (F.col("readable") & F.col("_env_kind").isin("absent", "null", "array")).alias("page_ok"),
        F.when(is_array, F.try_variant_get("_env", "$", "array<variant>")).alias("docs"),
        F.when(is_array, F.from_json("body", "envelopes array<string>").getField("envelopes")).alias("texts"),
        F.when(F.col("readable"), total).alias("total"),
    )


def _items() -> Column:
    """Documents paired with their texts in one array, so exploding copies each document once
    instead of carrying the whole page's texts into every output row."""
    texts = F.coalesce(F.col("texts"), F.array_repeat(F.lit(None).cast("string"), F.size("docs")))
    return F.when(F.col("docs").isNotNull(), F.arrays_zip(F.col("docs").alias("v"), texts.alias("text")))


def explode_documents(parsed_pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """One row per document of every page whose envelopes member is an array.

    Columns: fetched_at, start_position, position, doc (JSON text), v (VARIANT).
    With ``keep_pages`` every page also contributes one row with a NULL position
    carrying ``page_ok`` and, for rejected pages, ``page_body``, so a single pass
    over the parsed pages serves documents, page rejects and page counts.
    """
    explode = F.posexplode_outer if keep_pages else F.posexplode
    extra = []
    if keep_pages:
        extra = [
            "page_ok",
            F.when(~F.col("page_ok"), F.col("body")).alias("page_body"),
        ]
    # Pages without a documents array have docs = NULL and add no rows (no filter, so
    # nothing is pushed below the parse).
    exploded = parsed_pages.select(
        "fetched_at",
        "start_position",
        *extra,
        explode(_items()).alias("position", "item"),
    ).select("*", F.col("item.v").alias("v"), F.col("item.text").alias("_text"))
    text = F.col("_text")
    is_object = F.try_variant_get("v", "$", "map<string,variant>").isNotNull()
    doc = F.when(is_object & text.isNotNull(), text).otherwise(F.coalesce(F.to_json("v"), F.lit("null")))
    out = exploded.select(
        "fetched_at",
        "start_position",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("position").isNotNull(), doc).alias("doc"),
        "v",
        *(["page_ok", "page_body"] if keep_pages else []),
    )
    return out


def scan_envelope_pages(pages: DataFrame) -> DataFrame:
    """Every envelope document of every landed page, in arrival order, as JSON text."""
    return explode_documents(parse_pages(pages)).select(*ARRIVAL, "doc")


def changed_since(pages: DataFrame, from_ts) -> DataFrame:
    """Pages fetched at or after ``from_ts`` with its fraction of a second dropped (inclusive)."""
    bound = truncate_to_second(F.lit(from_ts).cast("timestamp_ntz"))
    return pages.where(F.col("fetched_at") >= bound)


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per listing (distinct fetched_at): page rows, unreadable pages, documents, the announced total,
    announced page offsets with no page row, and whether the listing is complete."""
    per_page = parse_pages(pages).select(
        "fetched_at",
        "start_position",
        "readable",
        F.when(F.col("readable"), F.coalesce(F.size("docs"), F.lit(0))).otherwise(F.lit(0)).alias("n_docs"),
        "total",
    )
    listings = per_page.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.col("readable"), 0).otherwise(1)).cast("bigint").alias("bad_pages"),
        F.sum("n_docs").cast("bigint").alias("documents"),
        F.max("total").alias("declared_total"),
    )
    offsets = per_page.select("fetched_at", "start_position").distinct()
    present = (
        offsets.join(listings.select("fetched_at", "declared_total"), "fetched_at")
        .where(
            (F.col("start_position") >= 0)
            & (F.col("start_position") < F.col("declared_total"))
            & (F.pmod("start_position", F.lit(PAGE_SIZE)) == 0)
        )
        .groupBy("fetched_at")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    expected = F.when(
        F.col("declared_total") > 0,
        F.floor((F.col("declared_total") + F.lit(PAGE_SIZE - 1)) / F.lit(PAGE_SIZE)).cast("bigint"),
    ).otherwise(F.lit(0).cast("bigint"))
    missing = F.when(
        F.col("declared_total").isNotNull(), expected - F.coalesce(F.col("present"), F.lit(0).cast("bigint"))
    )
    out = listings.join(present, "fetched_at", "left").select(
        "fetched_at",
        "pages",
        "bad_pages",
        "documents",
        "declared_total",
        missing.alias("missing_pages"),
    )
    complete = (
        F.col("declared_total").isNotNull()
        & (F.col("bad_pages") == 0)
        & (F.col("missing_pages") == 0)
        & (F.col("documents") == F.col("declared_total"))
    )
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


def page_rejects(page_documents: DataFrame) -> DataFrame:
    """Pages that are not a readable JSON object, or whose envelopes member is not an array.

    Takes the output of ``explode_documents(..., keep_pages=True)``.
    """
    return page_documents.where(F.col("position").isNull() & ~F.col("page_ok")).select(
        "fetched_at",
        "start_position",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("envelope_id"),
        F.lit("page").alias("stage"),
        F.lit("unreadable_page").alias("reason"),
        F.col("page_body").alias("raw_json"),
    )
