"""Recipient collections: choosing embedded or fetched collections, validation and flattening.

A document's collection is its ``recipients`` member when that is truthy (so
``{"signers": []}`` counts, while absent, ``null`` and ``{}`` do not);
otherwise it is the latest separately fetched response for the same envelope
id.  The four arrays ``signers``, ``carbonCopies``, ``certifiedDeliveries``
and ``agents`` are read in that order; other arrays are ignored.

Recipient-stage problems keep the envelope row but skip every recipient of the
document.  They are checked per document with higher-order functions over its
own arrays, so validation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import hours_between, json_text, member, parse_iso_timestamp
from inkwell.functions.json_values import is_object_sql, kind_sql, member_sql
from inkwell.functions.timestamps import sql_string
from inkwell.operators.documents import bad_timestamp_sql, timestamp_text
from inkwell.operators.feed import ARRIVAL

# Recipient arrays of a collection, in the order the sync reads them (array_rank 0..3).
RECIPIENT_ARRAYS = ["signers", "carbonCopies", "certifiedDeliveries", "agents"]
# Recipient timestamp members and the columns they fill.
RECIPIENT_TIMESTAMPS = [
    ("sentDateTime", "sent_at"),
    ("deliveredDateTime", "delivered_at"),
    ("signedDateTime", "signed_at"),
    ("declinedDateTime", "declined_at"),
]
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest fetched recipient response per envelope id (identical landed copies count once)."""
    latest = responses.groupBy("envelope_id").agg(
        F.max_by(F.struct("fetched_at", "body"), "fetched_at").alias("r")
    )
    return latest.select(
        "envelope_id",
        F.col("r.fetched_at").alias("response_fetched_at"),
        F.col("r.body").alias("response_body"),
    )


def read_bodies(rows: DataFrame) -> DataFrame:
    """Add ``cv``, the ``response_body`` as a VARIANT; NULL unless the whole body is one JSON object."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parsed as the only element of an array, because the parser stops at the end of a value.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("response_body"), F.lit("]")))
    parts = rows.withColumn("_parts", F.try_variant_get(listed, "$", "array<variant>"))
    whole = (F.size("_parts") == 1) & F.col("response_body").rlike(r"(?s)^\s*\{.*\}\s*\z")
    return parts.withColumn("cv", F.when(whole, F.col("_parts")[0])).drop("_parts")


def choose_collections(docs: DataFrame, responses: DataFrame) -> DataFrame:
    """The recipient collection of each accepted document: ``source`` (embedded, fetched or missing),
    ``collection`` (JSON text) and ``cv`` (VARIANT), beside the document's place, id and text.

    Documents with embedded recipients pass straight through; only those that
    need the fallback are joined, to responses reduced to one row per envelope id.
    """
    kept = [*ARRIVAL, "envelope_id", "doc"]
    given = docs.where("embedded").select(
        *kept,
        F.lit("embedded").alias("source"),
        F.to_json("recipients").alias("collection"),
        F.col("recipients").alias("cv"),
    )
    needing = docs.where("NOT embedded").select(*kept)
    # Not broadcast: each sync run would pass its responses through the driver.
    ids = needing.select("envelope_id").distinct().hint("merge")
    wanted = latest_responses(responses.join(ids, "envelope_id", "left_semi")).hint("merge")
    fetched = F.col("response_body").isNotNull()
    looked_up = read_bodies(needing.join(wanted, "envelope_id", "left")).select(
        *kept,
        F.when(fetched, F.lit("fetched")).otherwise(F.lit("missing")).alias("source"),
        F.col("response_body").alias("collection"),
        "cv",
    )
    return given.unionByName(looked_up)


def _tagged_sql(rank: int, array_col: str) -> str:
    """SQL tagging each element of one array with its rank, position and the members validation reads."""
    fields = ", ".join(f"'{f}', {member_sql('x', f)}" for f, _ in RECIPIENT_TIMESTAMPS)
    return (
        f"transform(coalesce(try_variant_get({array_col}, '$', 'array<variant>'), CAST(array() AS array<variant>)), "
        f"(x, i) -> named_struct('array_rank', {rank}, 'array_position', i, 'x', x, "
        f"'is_object', {is_object_sql('x')}, {fields}, 'routingOrder', {member_sql('x', 'routingOrder')}))"
    )


def routing_order_sql(r: str) -> str:
    """SQL for routingOrder as an integer: 0 when absent, numbers truncated toward zero, integer text
    parsed; NULL marks a value that cannot be read (null, empty, non-integer text, containers)."""
    kind = kind_sql(r)
    text = f"variant_get({r}, '$', 'string')"
    return (
        f"(CASE WHEN {r} IS NULL THEN 0 "
        f"WHEN {kind} = 'number' THEN try_cast(try_variant_get({r}, '$', 'double') AS INT) "
        f"WHEN {kind} = 'boolean' THEN CASE WHEN variant_get({r}, '$', 'boolean') THEN 1 ELSE 0 END "
        f"WHEN {kind} = 'string' AND {text} RLIKE {sql_string(_INTEGER_TEXT)} "
        f"THEN try_cast(regexp_replace({text}, {sql_string(r'^[+]|^\s+|\s+$')}, '') AS INT) END)"
    )


def routing_order(r: Column | str) -> Column:
    """routingOrder as an integer (see ``routing_order_sql``); ``r`` is a member VARIANT."""
    if isinstance(r, str):
        return F.expr(routing_order_sql(r))
    raise TypeError("routing_order takes a SQL expression")


def _checked_sql(tagged: str) -> str:
    bad = " OR ".join(bad_timestamp_sql(f"e.{f}") for f, _ in RECIPIENT_TIMESTAMPS)
    return (
        f"transform({tagged}, e -> named_struct('array_rank', e.array_rank, 'array_position', e.array_position, "
        f"'x', e.x, 'is_object', e.is_object, 'bad_ts', ({bad}), "
        f"'routing_order', {routing_order_sql('e.routingOrder')}))"
    )


def classify_recipients(with_collections: DataFrame) -> DataFrame:
    """Validate each document's collection at the recipient stage.

    Adds ``elements`` (every element of the four arrays with its rank, position
    and checks) and ``recipient_reason`` (NULL when every recipient can be
    written).  The checks run per document with higher-order functions, so
    validation needs no shuffle.
    """
    arrays = with_collections.select(
        "*",
        F.expr(is_object_sql("cv")).alias("_cv_object"),
        *[F.expr(member_sql("cv", name)).alias(f"_a_{name}") for name in RECIPIENT_ARRAYS],
    )
    arrays_bad = " OR ".join(
        f"({kind_sql(f'_a_{name}')} NOT IN ('absent', 'array'))" for name in RECIPIENT_ARRAYS
    )
    concat = ", ".join(_tagged_sql(rank, f"_a_{name}") for rank, name in enumerate(RECIPIENT_ARRAYS))
    tagged = arrays.select(
        *with_collections.columns,
        "_cv_object",
        F.expr(f"({arrays_bad})").alias("_arrays_bad"),
        F.expr(f"CASE WHEN _cv_object THEN concat({concat}) END").alias("_tagged"),
    )
    checked = tagged.select("*", F.expr(_checked_sql("_tagged")).alias("elements"))
    reason = F.expr(
        "CASE WHEN source = 'missing' THEN 'missing_recipients' "
        "WHEN NOT _cv_object THEN 'bad_recipients' "
        "WHEN _arrays_bad THEN 'bad_recipients' "
        "WHEN exists(elements, e -> NOT e.is_object) THEN 'bad_recipients' "
        "WHEN exists(elements, e -> e.bad_ts) THEN 'bad_timestamp' "
        "WHEN exists(elements, e -> e.routing_order IS NULL) THEN 'bad_routing_order' END"
    )
    return checked.select(*with_collections.columns, "elements", reason.alias("recipient_reason"))


def judge_missing(rejects: DataFrame, responses: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Rejects for missing recipients whose response has landed since, judged anew.

    One row per reject with ``response_at`` (fetch time of the latest response, which is the collection),
    ``outcome`` and ``recipients`` (elements of the collection if it passed, else 0).  The outcome is
    ``superseded`` if the stored envelope was written after both the reject and the response, the reason
    for which the collection fails, or ``passed``.  ``flatten_recipients`` takes the rows that passed.
    """
    missing = rejects.where("stage = 'recipients' AND reason = 'missing_recipients'")
    asked = missing.select("envelope_id").distinct()
    landed = latest_responses(responses.join(asked, "envelope_id", "left_semi"))
    written = envelopes.select("envelope_id", "synced_at").join(asked, "envelope_id", "left_semi")
    found = missing.select("id", *ARRIVAL, "envelope_id", "rejected_at").join(landed, "envelope_id")
    read = read_bodies(found.join(written, "envelope_id", "left")).withColumn("source", F.lit("fetched"))
    newer = F.col("synced_at") > F.greatest("rejected_at", "response_fetched_at")
    outcome = F.when(newer, "superseded").otherwise(F.coalesce("recipient_reason", F.lit("passed")))
    judged = classify_recipients(read).withColumn("outcome", outcome)
    passed = F.col("outcome") == "passed"
    return judged.select(
        "id", *ARRIVAL, "envelope_id", F.col("response_fetched_at").alias("response_at"), "outcome",
        F.when(passed, F.size("elements")).otherwise(0).cast("bigint").alias("recipients"),
        "elements",
        F.when(~passed, F.col("outcome")).alias("recipient_reason"),
    )


def flatten_recipients(classified: DataFrame) -> DataFrame:
    """One typed row per recipient of every document without a recipient-stage rejection."""
    ok = classified.where(F.col("recipient_reason").isNull())
    exploded = ok.select(*ARRIVAL, "envelope_id", F.explode("elements").alias("e")).select(
        *ARRIVAL,
        "envelope_id",
        F.col("e.array_rank").cast("int").alias("array_rank"),
        F.col("e.array_position").cast("int").alias("array_position"),
        F.col("e.routing_order").alias("routing_order"),
        *[member("e.x", name).alias(f"_{name}") for name in _TEXT_MEMBERS],
        *[member("e.x", field).alias(f"_{field}") for field, _ in RECIPIENT_TIMESTAMPS],
    )
    texts = exploded.select(
        *ARRIVAL, "array_rank", "array_position", "envelope_id", "routing_order",
        *[json_text(f"_{name}").alias(col) for name, col in _TEXT_MEMBERS.items()],
        *[timestamp_text(f"_{field}").alias(f"_t_{col}") for field, col in RECIPIENT_TIMESTAMPS],
    )
    typed = texts.select(
        *ARRIVAL, "array_rank", "array_position", "envelope_id", "routing_order",
        *_TEXT_MEMBERS.values(),
        *[parse_iso_timestamp(f"_t_{col}").alias(col) for _, col in RECIPIENT_TIMESTAMPS],
    )
    return typed.select(
        *ARRIVAL, "array_rank", "array_position", "envelope_id",
        "recipient_id", "name", "email", "role_name", "status", "routing_order",
        "sent_at", "delivered_at", "signed_at", "declined_at", "decline_reason",
        hours_between("sent_at", "signed_at").alias("hours_to_sign"),
    )


# Recipient text members and the columns they fill.
_TEXT_MEMBERS = {
    "recipientId": "recipient_id",
    "name": "name",
    "email": "email",
    "roleName": "role_name",
    "status": "status",
    "declinedReason": "decline_reason",
}


def lookup_latest_response(lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: the latest fetched recipient response of the asked id (exact match)."""
    asked = lookups.where(F.col("envelope_id").isNotNull())
    latest = latest_responses(responses.join(asked.select("envelope_id").distinct(), "envelope_id", "left_semi"))
    return asked.join(latest, "envelope_id").select(
        "request_id",
        "envelope_id",
        F.col("response_fetched_at").alias("fetched_at"),
        F.col("response_body").alias("body"),
    )


__all__ = [
    "RECIPIENT_ARRAYS",
    "choose_collections",
    "classify_recipients",
    "flatten_recipients",
    "judge_missing",
    "latest_responses",
    "lookup_latest_response",
    "routing_order",
]


# Cross-check SQL (DuckDB dialect) for the per-request recipient lookup.
LOOKUP_RECIPIENTS_SQL = """
WITH latest AS (SELECT envelope_id, max(fetched_at) AS fetched_at FROM recipient_responses GROUP BY envelope_id),
     copies AS (SELECT DISTINCT envelope_id, fetched_at, body FROM recipient_responses)
SELECT l.request_id, l.envelope_id, c.fetched_at, c.body
FROM envelope_lookups l
JOIN latest x ON x.envelope_id = l.envelope_id
JOIN copies c ON c.envelope_id = x.envelope_id AND c.fetched_at = x.fetched_at
"""
