"""The stages one after another over a small folder of made-up tables."""

import tempfile
from random import Random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark):
    draw = Random(8)

    def prose(n):
        return " ".join(f"w{draw.randrange(10**5)}" for _ in range(n))

    item, long_text = prose(30), prose(2000)
    rows = [(i, prose(60), "en", f"s{i % 3}", 0) for i in range(150)]
    rows += [(200 + i, f"{prose(40)} numbskull {prose(10)}", "en", "s1", 0) for i in range(60)]
    rows += [(300, "Copy me", None, "s1", 0), (301, "copy me", None, None, 0), (302, long_text, "en", "s2", 0)]
    rows += [(303, long_text + " end", "en", "s2", 0), (304, f"{prose(20)} {item} {prose(20)}", "en", "s2", 0)]
    rows += [(305, None, None, None, None), (306, "", "en", "s0", 0)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(200 <= r[0] < 300)) for r in rows]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    left, gone = documents, []
    for _, stage in corpus_pipeline.STAGES:
        before, left = left, corpus_pipeline.written(stage(spark, left, folder))
        ids = {r.doc_id for r in before.collect()} - {r.doc_id for r in left.collect()}
        gone.append(ids)
    assert gone[:4] == [set(range(200, 260)), {300, 305}, {303}, {304}]
    assert left.columns[:5] == documents.columns
    assert left.where("copies < 1 OR copies > 3").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r.doc_id for r in left.collect()}
