"""URL filtering: prefix rules, and a Bloom filter cascade for a list of hosts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from inkwell.sources.tables import written

#: Bits that one cascade may take; longer lists are dealt out over several cascades.
MAX_FILTER_BITS = 1 << 29
#: Bits for each key of a level, and positions set for it: about 1 % false positives.
BITS_PER_KEY, PROBES = 10, 7


@dataclass(frozen=True)
class UrlRule:
    """Judges all urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits, or NULLs."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(longest_first):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _positions(keys: Iterable[str], bits: int, level: int) -> np.ndarray:
    """Bit positions of each key at a level, one row per key."""
    halves = np.frombuffer(b"".join(xxh3_128_digest(k, level) for k in keys), np.uint64).reshape(-1, 2)
    return (halves[:, :1] + np.arange(PROBES, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1))) % np.uint64(bits)


def _passes(keys: pd.Series, level_bits: np.ndarray, level: int) -> np.ndarray:
    at = _positions(keys, len(level_bits) * 8, level)
    return (level_bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def _level(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """Bloom filter of the keys.  Tasks send the distinct bytes they set, which are merged first."""
    size = max(8, -(-count * BITS_PER_KEY // 8))

    def set_bytes(batches):
        for batch in batches:
            at = np.unique(_positions(batch["key"], size * 8, level))
            yield pd.DataFrame({"byte": (at >> np.uint64(3)).astype(np.int64), "bit": 1 << (at & np.uint64(7)).astype(np.int32)})

    level_bits = np.zeros(size, np.uint8)
    merged = keys.mapInPandas(set_bytes, "byte bigint, bit int").groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    found = merged.toPandas()
    level_bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return level_bits


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Levels of a cascade for ``keys`` (``key``, ``listed``), the complete universe, each key once.

    Level one holds the listed keys, level two the unlisted keys that pass level one, level three the
    listed keys that pass level two, and so on until a level lets no wrong key pass.  The keys at
    which a lookup ends then tell exactly whether any key of the universe is listed.
    """
    levels: list[np.ndarray] = []
    inside, outside = keys.where("listed"), keys.where("NOT listed")
    count = inside.count()
    while count:
        number = len(levels)
        bits = _level(inside, count, number)
        levels.append(bits)
        passing = F.pandas_udf(lambda key, b=bits, n=number: pd.Series(_passes(key, b, n)), "boolean")
        wrong = written(outside.where(passing("key")))
        inside, outside, count = wrong, inside, wrong.count()
    return levels


def listed_by(levels: list[np.ndarray]):
    """Column function: is a key of the universe listed, by the cascade alone?"""

    @F.pandas_udf("boolean")
    def listed(key: pd.Series) -> pd.Series:
        result = np.zeros(len(key), bool)
        at = np.arange(len(key))
        for number, bits in enumerate(levels):
            at = at[_passes(key.iloc[at], bits, number)] if len(at) else at
            result[at] = number % 2 == 0
        return pd.Series(result)

    return listed


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    is_listed: Column,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Verdict on every url: the id, ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting rule decides.  Where none fits, hosts on the block list are blocked and others
    allowed.  ``is_listed`` is a condition on ``host`` that defines the list; it is evaluated once per
    distinct host, and urls are then looked up in the cascade, without a join.  A url that is NULL or
    has no ``://`` has an empty host and is allowed.
    """
    host, path = url_parts(F.col(url_column))
    judged = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    keys = written(judged.select("host").distinct().select(F.col("host").alias("key"), is_listed.alias("listed")))
    n_listed = keys.where("listed").count()
    shares = -(-n_listed * BITS_PER_KEY // MAX_FILTER_BITS) or 1
    parts = []
    for share in range(shares):
        cascade = build_cascade(keys.where(F.pmod(F.xxhash64("key"), F.lit(shares)) == share))
        part = judged.where(F.pmod(F.xxhash64("host"), F.lit(shares)) == share)
        parts.append(part.withColumn("listed", listed_by(cascade)("host")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return reduce(DataFrame.union, parts).select(
        F.col("id").alias(id_column), "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict")
    )
