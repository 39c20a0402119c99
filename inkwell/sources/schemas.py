"""Declared schemas of every table the engine reads or writes.  Types are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, L, I, D = StringType(), TimestampNTZType(), LongType(), IntegerType(), DoubleType()

ENVELOPE_PAGES = _schema(("fetched_at", TS), ("start_position", I), ("body", S))
RECIPIENT_RESPONSES = _schema(("envelope_id", S), ("fetched_at", TS), ("body", S))
ENVELOPE_LOOKUPS = _schema(("request_id", L), ("envelope_id", S), ("requested_at", TS))

ENVELOPES = _schema(
    ("id", L),
    ("envelope_id", S),
    ("status", S),
    ("subject", S),
    ("sender_name", S),
    ("sender_email", S),
    ("created_at", TS),
    ("sent_at", TS),
    ("delivered_at", TS),
    ("completed_at", TS),
    ("voided_at", TS),
    ("void_reason", S),
    ("hours_to_sign", D),
    ("raw_json", S),
    ("synced_at", TS),
)

RECIPIENTS = _schema(
    ("id", L),
    ("envelope_id", S),
    ("recipient_id", S),
    ("name", S),
    ("email", S),
    ("role_name", S),
    ("status", S),
    ("routing_order", I),
    ("sent_at", TS),
    ("delivered_at", TS),
    ("signed_at", TS),
    ("declined_at", TS),
    ("decline_reason", S),
    ("hours_to_sign", D),
)

# Documents that earlier runs set aside, with the run time of each.
ENVELOPE_REJECTS = _schema(
    ("id", L), ("fetched_at", TS), ("start_position", I), ("position", I), ("envelope_id", S), ("stage", S),
    ("reason", S), ("raw_json", S), ("rejected_at", TS),
)

SYNC_STATE = _schema(("id", L), ("key", S), ("value", S))

REJECTS = _schema(
    ("fetched_at", TS),
    ("start_position", I),
    ("position", I),
    ("envelope_id", S),
    ("stage", S),
    ("reason", S),
    ("raw_json", S),
)

# One row per committed version of a store; ``whole`` tells whole copies from versions of changed rows.
COMMIT_LOG = _schema(
    ("version", L), ("as_of", TS), ("batch_id", L), ("committed", BooleanType()), ("attempt", S), ("stream_id", S),
    ("whole", BooleanType()),
)

DECLARED = {
    "envelope_pages": ENVELOPE_PAGES,
    "recipient_responses": RECIPIENT_RESPONSES,
    "envelope_lookups": ENVELOPE_LOOKUPS,
    "envelopes": ENVELOPES,
    "recipients": RECIPIENTS,
    "sync_state": SYNC_STATE,
    "rejects": REJECTS,
    "envelope_rejects": ENVELOPE_REJECTS,
}

ENVELOPE_COLUMNS = [f.name for f in ENVELOPES.fields]
RECIPIENT_COLUMNS = [f.name for f in RECIPIENTS.fields]
# Columns a merge overwrites; id is kept for stored rows.
ENVELOPE_PAYLOAD = [c for c in ENVELOPE_COLUMNS if c != "id"]
RECIPIENT_PAYLOAD = [c for c in RECIPIENT_COLUMNS if c != "id"]

__all__ = [
    "DECLARED",
    "ENVELOPE_PAGES",
    "RECIPIENT_RESPONSES",
    "ENVELOPE_LOOKUPS",
    "ENVELOPES",
    "RECIPIENTS",
    "SYNC_STATE",
    "REJECTS",
    "ENVELOPE_REJECTS",
    "COMMIT_LOG",
    "ENVELOPE_COLUMNS",
    "RECIPIENT_COLUMNS",
    "ENVELOPE_PAYLOAD",
    "RECIPIENT_PAYLOAD",
]
