"""Language identification: accuracy on documents kept back, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from inkwell.llm.language import AT_ONCE, Pairwise, fit_languages, language, profile
from inkwell.llm.queries import languages


def test_accuracy_on_documents_kept_back(spark, data_dir):
    got = languages(spark, f"{data_dir}/sf0.01")
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = got.join(documents.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    by_language = {r.lang: [x.lang_pred == r.lang for x in rows if x.lang == r.lang] for r in rows}
    assert len(by_language) == 4 and all(np.mean(right) > 0.97 for right in by_language.values())
    assert all(0 <= r.score <= 1 for r in rows)
    assert got.count() == documents.count()


def test_odd_texts(spark):
    # Made-up sentences for the test; "xx" is in no family.
    texts = {"en": "the thing with the other", "de": "das ding mit dem anderen", "fr": "la chose avec les autres", "xx": "жук лежит"}
    rows = [(i, text + f" {word}", lang) for i, (lang, text, word) in enumerate(
        (lang, text, word) for lang, text in texts.items() for word in ("a", "b", "c"))]
    rows += [(None, "the", "fr"), (90, None, "fr"), (91, "the other thing", None), (92, "123 !?", "fr")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(documents)
    asked = [None, "", " \n", "123 ...", "THE OTHER, THING", "mit dem Ding!", "avec les choses", "жук", "жук " * 400_000]
    frame = spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(asked)], "i int, text string, lang string, score double")
    got = [r.found for r in frame.select("i", language(F.col("text"), model).alias("found")).orderBy("i").collect()]
    assert [r.lang for r in got] == ["und"] * 4 + ["en", "de", "fr", "xx", "xx"]
    assert [r.score for r in got[:4]] == [0.0] * 4 and all(r.score > 0.5 for r in got[4:])


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    found = documents.select(language(F.col("text"), fit_languages(documents)).alias("found")).first().found
    assert tuple(found) == ("und", 0.0)


def test_profile_does_not_depend_on_blocks(monkeypatch):
    text = "Some words, ünd mehr. " * 50
    whole = profile(text)
    monkeypatch.setattr("inkwell.llm.language.AT_ONCE", 7)
    assert AT_ONCE > 7 and np.array_equal(profile(text), whole)


def test_votes_of_three_classes():
    rows = np.eye(3, dtype=np.float32).repeat(4, axis=0)
    best, sure = Pairwise(rows, np.array(list("aaaabbbbcccc"))).predict(rows)
    assert best.tolist() == [0] * 4 + [1] * 4 + [2] * 4 and (sure > 0.5).all()
