"""Restoring disguised words, and scores on held-out documents."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.llm.deobfuscation import Restorer, trigram_counts
from inkwell.llm.toxicity import _feature_counts, _known_features, _likely_among, features, fit_toxicity, toxicity

PLAIN = "the weather report says that rain and wind will reach the coast before the evening and people stay home".split()
# Mild made-up insults stand for toxic words.
RUDE = ["numbskull", "blockhead", "dimwit"]
DISGUISED = ["numb5kull", "bl0ckhead", "d1mw1t", "dimwiiiit", "d.i.m.w.i.t", "d i m w i t"]


def _documents():
    draw, rows = Random(1), []
    for i in range(600):
        words = [draw.choice(PLAIN) + draw.choice(("", "", "s", "ing")) for _ in range(draw.randint(5, 80))]
        rude = i % 3 == 0
        if rude:
            words.insert(draw.randrange(len(words)), draw.choice(RUDE).upper() + draw.choice(("", "!", "***")))
        rows.append((i, " ".join(words), int(rude), "x"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    documents = spark.createDataFrame(_documents(), "doc_id bigint, text string, toxic int, id string")
    return fit_toxicity(documents, documents.where("doc_id < 400").select("doc_id", "toxic"))


def test_trigrams_count_every_text(spark):
    counts = trigram_counts(spark.createDataFrame([("Ab",), ("ab é",), (None,), ("",)], "text string"))
    a, b = 1, 2
    assert counts[0, a, b] == 2 and counts[a, b, 0] == 2 and counts[27, 27, 0] == 1


def test_disguises_are_undone(model):
    for disguised in DISGUISED:
        assert set(RUDE) & {w.decode() for w in model.restorer.words(f"you {disguised} there")}, disguised
    assert model.restorer.words("Plain, words! (only)") == {b"plain", b"words", b"only"}


def test_letter_spaced_words_are_told_apart(model):
    # Made-up insults, as above.
    cases = {
        "you are a d i m w i t": {"dimwit"},
        "a d i m w i t.": {"dimwit"},
        "(d i m w i t), they say": {"dimwit"},
        "you d i m w i t b l o c k h e a d!": {"dimwit", "blockhead"},
        "n u m b 5 k u l l d 1 m w i t": {"numbskull", "dimwit"},
    }
    for text, insults in cases.items():
        assert insults <= {w.decode() for w in model.restorer.words(text)}, text
        assert model.score(text) >= 0.7, text


def test_disguised_words_with_accents(spark):
    # Made-up text; the words stand for insults.
    restorer = Restorer(trigram_counts(spark.createDataFrame([("le crétin est un imbécile " * 20,)], "text string")))
    for disguised, plain in {"crét1n": "crétin", "imb.é.cile": "imbécile", "créééétin": "crétin", "i m b é c 1 l e.": "imbécile"}.items():
        assert plain.encode() in restorer.words(f"un {disguised}"), disguised
    assert "là".encode() in restorer.words("là")


def test_held_out_documents(spark, model):
    rows = _documents()[400:]
    assert all((model.score(text) >= 0.7) == bool(toxic) for _, text, toxic, _ in rows)
    assert all(model.score(f"the rain {word} stays") >= 0.7 for word in DISGUISED)
    odd = spark.createDataFrame([(None,), ("",), ("rain " * 200_000,), (f"{'rain ' * 200_000}dimwit",)], "text string")
    assert [r[0] >= 0.7 for r in odd.select(toxicity(F.col("text"), model)).collect()] == [False, False, False, True]


def test_every_labelled_document_counts(spark):
    # Made-up insults, each in three of 60,000 documents: as many as a word needs to be told.
    insults = ["numbskull", "blockhead", "dimwit", "nitwit", "halfwit", "dunderhead", "pillock", "muppet"]
    rude = F.element_at(F.array(*map(F.lit, insults)), (F.col("doc_id") % 8 + 1).cast("int"))
    documents = spark.range(60_000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 24).cast("int").alias("toxic")
    ).withColumn("text", F.when(F.col("toxic") > 0, F.concat(F.lit("you "), rude)).otherwise("you and the rain"))
    model = fit_toxicity(documents, documents.select("doc_id", "toxic"))
    assert all(model.score(f"the {word}") >= 0.7 for word in insults)
    assert model.score("you and the rain") < 0.5


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "x")], "doc_id bigint, text string")
    nothing = spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, toxic int")
    assert fit_toxicity(documents, nothing).score("x") < 0.01
    assert isinstance(fit_toxicity(documents.limit(0), nothing).restorer, Restorer)


def test_features_count_once_for_each_document():
    draw = Random(3)
    documents = [[w.encode() for w in {draw.choice(PLAIN) + draw.choice(("", "s", "ing", "é")) for _ in range(9)}] for _ in range(40)]
    toxic = np.array([i % 3 == 0 for i in range(41)])
    seen = Counter(x for words in documents for x in set().union(*map(features, words)))
    rude = Counter(x for words in documents[::3] for x in set().union(*map(features, words)))
    counted = [row for part in _feature_counts(toxic, [*documents, []]) for row in part.itertuples(index=False)]
    assert {row.feature: (row.toxic, row.n) for row in counted} == {x: (rude[x], n) for x, n in seen.items()}
    assert len(counted) == len(seen)


def test_known_features_are_those_of_the_words():
    words = [f"{a}{b}".encode() for a in ("crétin", "créa", "rain", "ra", "éé", *PLAIN) for b in ("", "s", "ing", "é", "éés")]
    every = sorted({x for word in words for x in features(word)})
    names = set(Random(4).sample(every, len(every) // 2))
    known = _known_features(names)
    for word in words:
        assert known([word]) == names & set(features(word)), word
    assert known(words) == names


def test_few_texts_move_that_have_no_label(spark):
    texts = spark.range(20_000).selectExpr("id - 9000 AS id", "'x' AS text")
    labelled = texts.where("id % 10 = 0").select("id")
    kept = [r.id for r in _likely_among(texts, labelled).collect()]
    assert {r.id for r in labelled.collect()} <= set(kept) and len(kept) == len(set(kept)) < 2_100
