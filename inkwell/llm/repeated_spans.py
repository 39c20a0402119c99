"""Removing passages that repeat across documents, by runs of consecutive sentences."""

from __future__ import annotations

import re
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from inkwell.llm.shared import expand_texts
from inkwell.sources.tables import written

#: A run has at least so many words.
RUN_WORDS = 20
#: A sentence with the white space after it.
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n|$)\s*")


def sentences(text: str | None) -> list[str]:
    """The text cut after . ! ? and line breaks; joined again, the parts are the text."""
    return [s for s in _SENTENCE.findall(text or "") if s]


def runs(text: str | None) -> list[tuple[int, int, bytes]]:
    """First sentence, end and hash of each run.

    Runs are the shortest ones with enough words that start at a sentence or end at one; a long sentence
    is a run by itself.  Equal passages have equal runs wherever they stand, and the runs of a passage
    with enough words cover all its sentences.  White space and case do not count.
    """
    words = [s.lower().split() for s in sentences(text)]
    before = [0, *accumulate(map(len, words))]
    found, start = set(), 0
    for end in range(1, len(words) + 1):
        while before[end] - before[start] >= RUN_WORDS:
            found.add((start, end))
            start += 1
        if start:
            found.add((start - 1, end))
    plain = [" ".join(s) for s in words]
    # A text may begin with an empty line; a run from there would equal the run after it.
    return [(a, b, xxh3_128_digest(" ".join(plain[a:b]))) for a, b in sorted(found) if plain[a]]


def without_spans(text: str | None, spans: list[tuple[int, int]]) -> tuple[str | None, int]:
    """The text without the sentences that the spans cover, and how many those are."""
    if not len(spans):
        return text, 0
    parts = sentences(text)
    covered = {i for start, end in spans for i in range(start, end)}
    return "".join(s for i, s in enumerate(parts) if i not in covered), len(covered)


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without repeated passages: the id, ``text``, ``removed_sentences``, ``removed_spans``.

    One row per document.  Of equal runs the first stays, by id and place in the text; sentences that
    any other of them covers are removed.  This holds within a document as well.  Rows that repeat an
    id are ordered by their text; of rows that repeat both, all keep their first passages.  A NULL text
    stays NULL.  ``removed_spans`` lists the repeated runs as (first sentence, end).
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("version")
    )

    hashed = written(expand_texts(texts, runs, "first int, end int, hash binary"))
    place = F.struct("id", "version", "first")
    ends = hashed.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
    # Written, so that the join shuffles both sides itself and can split a passage that very many share.
    repeated = written(ends.where("n > 1").select("hash", "kept"))
    spans = (
        hashed.join(repeated, "hash")
        .where(~place.eqNullSafe(F.col("kept")))
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    )

    @F.pandas_udf("text string, removed int")
    def cleaned(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [
            without_spans(t, [] if s is None else [(x["first"], x["end"]) for x in s]) for t, s in zip(text, found)
        ]
        return pd.DataFrame(rows, columns=["text", "removed"])

    matched = texts.alias("t").join(
        spans.alias("s"), F.expr("t.id <=> s.id AND t.version <=> s.version"), "left"
    )
    return matched.select(
        F.col("t.id").alias(id_column), cleaned("t.text", "s.spans").alias("result"), F.col("s.spans").alias("spans")
    ).select(
        id_column,
        "result.text",
        F.col("result.removed").alias("removed_sentences"),
        F.sort_array(F.coalesce("spans", F.expr("array()"))).alias("removed_spans"),
    )
