"""Envelope documents: validation, typed mapping and timestamp parsing.

A document is rejected at the envelope stage, and writes nothing, when it is
not a JSON object, has no ``envelopeId`` (absent or null), has a ``sender``
that is present but not an object (``null`` included), or has a truthy
non-string value in one of its five timestamps.  The first matching reason is
reported.  Accepted documents map to the fourteen envelope columns; text is
kept exactly and any non-string scalar becomes its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import hours_between, is_truthy, json_text, member, parse_iso_timestamp
from inkwell.functions.json_values import is_object_sql, kind_sql, member_sql, text_sql, truthy_sql
from inkwell.operators.feed import ARRIVAL

# Envelope timestamp members and the columns they fill, in column order.
ENVELOPE_TIMESTAMPS = [
    ("createdDateTime", "created_at"),
    ("sentDateTime", "sent_at"),
    ("deliveredDateTime", "delivered_at"),
    ("completedDateTime", "completed_at"),
    ("voidedDateTime", "voided_at"),
]


# Members of a document that validation and mapping read.
DOCUMENT_MEMBERS = [
    "envelopeId",
    "status",
    "emailSubject",
    "sender",
    "voidedReason",
    "recipients",
    *[field for field, _ in ENVELOPE_TIMESTAMPS],
]


def m(name: str) -> str:
    """Name of the column that holds document member ``name`` as VARIANT."""
    return f"m_{name}"


def timestamp_text_sql(v: str) -> str:
    return f"(CASE WHEN {kind_sql(v)} = 'string' THEN variant_get({v}, '$', 'string') END)"


def bad_timestamp_sql(v: str) -> str:
    return f"({kind_sql(v)} <> 'string' AND {truthy_sql(v)})"


def timestamp_text(v: str) -> Column:
    """The text of a JSON timestamp member when it is a string; NULL otherwise."""
    return F.expr(timestamp_text_sql(v))


def is_bad_timestamp(v: str) -> Column:
    """A truthy value that is not a string, which the sync cannot read as a time."""
    return F.expr(bad_timestamp_sql(v))


def classify_documents(docs: DataFrame) -> DataFrame:
    """Validate documents at the envelope stage and map them to the typed envelope columns.

    What replaces the parsed document ``v`` is all that later steps read: ``envelope_id`` (the envelopeId
    as text), ``envelope_reason`` (NULL when accepted), the mapped columns, the ``recipients`` member as
    VARIANT and ``embedded``, whether it is truthy.  Members are extracted once into columns and then
    inspected, so nothing re-walks the document.
    """
    keep = [c for c in docs.columns if c != "v"]
    members = docs.select(
        *keep,
        F.expr(is_object_sql("v")).alias("_is_object"),
        *[F.expr(member_sql("v", name)).alias(m(name)) for name in DOCUMENT_MEMBERS],
    )
    bad_ts = " OR ".join(bad_timestamp_sql(m(field)) for field, _ in ENVELOPE_TIMESTAMPS)
    read = members.select(
        *keep,
        "_is_object",
        F.expr(kind_sql(m("envelopeId"))).alias("_k_id"),
        F.expr(kind_sql(m("sender"))).alias("_k_sender"),
        F.expr(f"({bad_ts})").alias("_bad_ts"),
        F.expr(f"CASE WHEN _is_object THEN {text_sql(m('envelopeId'))} END").alias("envelope_id"),
        json_text(m("status")).alias("status"),
        json_text(m("emailSubject")).alias("subject"),
        F.expr(f"try_{member_sql(m('sender'), 'userName')}").alias("_sender_name"),
        F.expr(f"try_{member_sql(m('sender'), 'email')}").alias("_sender_email"),
        *[timestamp_text(m(field)).alias(f"_t_{col}") for field, col in ENVELOPE_TIMESTAMPS],
        json_text(m("voidedReason")).alias("void_reason"),
        F.col(m("recipients")).alias("recipients"),
        is_truthy(m("recipients")).alias("embedded"),
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("_k_id").isin("absent", "null"), F.lit("missing_id"))
        .when((F.col("_k_sender") != "absent") & (F.col("_k_sender") != "object"), F.lit("bad_sender"))
        .when(F.col("_bad_ts"), F.lit("bad_timestamp"))
    )
    typed = read.select(
        *keep, "envelope_id", reason.alias("envelope_reason"), "status", "subject",
        json_text("_sender_name").alias("sender_name"),
        json_text("_sender_email").alias("sender_email"),
        *[parse_iso_timestamp(f"_t_{col}").alias(col) for _, col in ENVELOPE_TIMESTAMPS],
        "void_reason", "recipients", "embedded",
    )
    return typed.withColumn("hours_to_sign", hours_between("sent_at", "completed_at"))


def map_envelopes(classified: DataFrame, as_of) -> DataFrame:
    """Accepted documents as envelope rows, repeats kept, with their arrival order.

    ``synced_at`` is ``as_of``; with ``as_of=None`` it is the document's own
    fetch time, which is what a replay of one run per listing stamps.
    """
    return classified.where(F.col("envelope_reason").isNull()).select(
        *ARRIVAL,
        "envelope_id", "status", "subject", "sender_name", "sender_email",
        *[col for _, col in ENVELOPE_TIMESTAMPS],
        "void_reason",
        "hours_to_sign",
        F.col("doc").alias("raw_json"),
        (F.col("fetched_at") if as_of is None else F.lit(as_of).cast("timestamp_ntz")).alias("synced_at"),
    )


def parse_feed_timestamps(docs: DataFrame) -> DataFrame:
    """One row per object document and envelope timestamp member: raw text, parsed value, error flag."""
    fields = F.array(*[F.lit(f) for f, _ in ENVELOPE_TIMESTAMPS])
    values = F.array(*[member("v", f) for f, _ in ENVELOPE_TIMESTAMPS])
    objects = docs.where(F.try_variant_get("v", "$", "map<string,variant>").isNotNull())
    exploded = objects.select(
        *ARRIVAL, F.explode(F.arrays_zip(fields.alias("field"), values.alias("value"))).alias("z")
    ).select(*ARRIVAL, F.col("z.field").alias("field"), F.col("z.value").alias("value"))
    staged = exploded.select(
        *ARRIVAL,
        "field",
        json_text("value").alias("raw"),
        timestamp_text("value").alias("_text"),
        is_bad_timestamp("value").alias("error"),
    )
    return staged.select(*ARRIVAL, "field", "raw", parse_iso_timestamp("_text").alias("parsed"), "error")
