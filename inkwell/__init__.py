"""inkwell: e-signature envelope analytics on Apache Spark.

Landed list-response pages (JSON) become typed ``envelopes`` and ``recipients``
tables through idempotent keyed merges, run as batch jobs or as a Structured
Streaming query, and a set of DataFrame reports reads the stored tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
