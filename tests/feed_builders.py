"""Builders for small landed pages and recipient responses used by the tests.

All envelopes, people and addresses here are made up for the tests.
"""

import datetime as dt
import json

from inkwell.sources.schemas import ENVELOPE_PAGES, RECIPIENT_RESPONSES


def page(fetched_at, envelopes, start_position=0, total=None, raw=None):
    """One landed page row; ``raw`` replaces the body text (for unreadable bodies)."""
    body = {"totalSetSize": str(len(envelopes) if total is None else total), "envelopes": envelopes}
    return (fetched_at, start_position, raw if raw is not None else json.dumps(body, ensure_ascii=False))


def pages_df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_PAGES)


def responses_df(spark, rows):
    return spark.createDataFrame(
        [(eid, at, body if isinstance(body, str) else json.dumps(body)) for eid, at, body in rows], RECIPIENT_RESPONSES
    )


def signer(rid, name, **extra):
    out = {"recipientId": rid, "name": name}
    out.update(extra)
    return out


T = dt.datetime
