"""Url verdicts, and exactness of the filter cascade."""

from pyspark.sql import functions as F

from inkwell.llm import url_filter
from inkwell.llm.url_filter import UrlRule, build_cascade, judge_urls, listed_by

RULES = (
    UrlRule("org", "/", "allow"), UrlRule("bad.org", "/x/", "block"), UrlRule("com", "/de/", "block"),
    UrlRule("com", "/de/ok", "allow"),
)
CASES = [
    ("http://bad.org/x/1", "bad.org", "/x/1", "bad.org/x/", "block"),
    ("http://www.BAD.org/x/1?a#b", "www.bad.org", "/x/1", "bad.org/x/", "block"),
    ("http://notbad.org/x/1", "notbad.org", "/x/1", "org/", "allow"),
    ("https://spam.org", "spam.org", "", None, "block"),
    ("https://a.com/de/ok?x=/de/", "a.com", "/de/ok", "com/de/ok", "allow"),
    ("https://a.com/De/", "a.com", "/De/", None, "allow"),
    ("x://spam.net?/q/", "spam.net", "", None, "block"),
    ("//a.com/de/", "", "", None, "allow"),
    ("http://É.com#/de/", "É.com", "", None, "allow"),
    ("http://a.com/1://b.com/2", "a.com", "/1://b.com/2", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(CASES)], "page_id bigint, url string, host string")
    got = judge_urls(pages, RULES, F.col("host").startswith("spam")).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in CASES]
    assert judge_urls(pages.limit(0), RULES, F.lit(True)).count() == 0


def test_cascade_is_exact(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.pmod(F.xxhash64("id"), F.lit(9)) == 0).alias("listed"))
    levels = build_cascade(keys)
    assert len(levels) > 2
    assert keys.where(listed_by(levels)("key") != F.col("listed")).count() == 0


def test_long_lists_take_several_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_FILTER_BITS", 400)
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".net/")).alias("url"))
    got = judge_urls(pages, (), F.col("host").like("h%1.net")).collect()
    assert len(got) == 300
    assert all((r.verdict == "block") == r.host.endswith("1.net") for r in got)
