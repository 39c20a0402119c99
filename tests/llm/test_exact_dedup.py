"""Exact duplicates against a dictionary of whole texts."""

import hashlib
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from inkwell.llm.exact_dedup import build_index, exact_duplicates, without_exact_duplicates

SCHEMA = "doc_id bigint, text string, slot string, size int"
ROWS = [
    (1, "Same Text", "a", 1), (2, "same text", "b", 2), (9, "SAME TEXT", None, 3), (9, "SAME TEXT", None, 3),
    (3, "É", None, None), (4, "é", None, None), (5, None, "x", 0), (6, "", "y", 0), (None, "lone", "z", 0),
    (7, "long " * 50_000, "l", 1), (8, "long " * 50_000, "l", 1), (10, "same text ", "s", 1),
]


def _lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def test_one_copy_of_each_text_stays(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[_lower(text)].append(doc_id)
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(got) == len(ROWS)
    by_hash = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in got:
        ids = by_hash[row.text_sha256]
        assert row.doc_id in ids and row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in got) == len(groups)
    assert all(row.doc_id == row.keep_id for row in got if row.kept)


def test_survivors_keep_their_columns(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    got = without_exact_duplicates(documents)
    assert got.schema == documents.schema
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 3, 4, 6, 8, 9, 10]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert without_exact_duplicates(empty).count() == 0


def test_overfull_buckets_are_split(spark):
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    index = build_index(documents, bucket_entries=100)
    buckets = index.groupBy("depth", "bucket").count().collect()
    assert sum(b["count"] for b in buckets) == 3000
    assert max(b["count"] for b in buckets) <= 100
    # No bucket lies inside another: their bit strings are prefix-free and cover every slot once.
    names = sorted(format(b.bucket, f"0{b.depth}b") if b.depth else "" for b in buckets)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for row in index.limit(50).collect():
        assert (row.slot % 2**64) >> (64 - row.depth) == row.bucket
