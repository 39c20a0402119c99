"""Repeated passages against a plain reading of the rule."""

import random

from inkwell.llm.repeated_spans import remove_repeated_spans, runs, sentences

SCHEMA = "doc_id bigint, text string, hash int, first string"


def _prose(draw, n_sentences):
    return " ".join(
        " ".join(f"w{draw.randrange(10**6)}" for _ in range(draw.randint(1, 15))) + draw.choice(".!?") for _ in range(n_sentences)
    )


def test_sentences_keep_the_text():
    for text in ["", "a", "a. b", "a\n\n b!? c..", " . . x", "\n"]:
        assert "".join(sentences(text)) == text
    assert runs(None) == runs("one. two. three.") == []


def _sentence(name, n_words):
    return " ".join(f"{name}{i}" for i in range(n_words)) + ". "


def test_passages_are_covered_to_both_ends(spark):
    passages = [[50], [40, 5, 5, 5], [5, 5, 40], [10, 5, 10], [3, 30, 3, 3, 18, 1]]
    rows = []
    for i, lengths in enumerate(passages):
        passage = "".join(_sentence(f"p{i}s{j}x", n) for j, n in enumerate(lengths))
        rows += [(10 * i + k, f"{_sentence(f'a{i}{k}x', 8)}{passage}{_sentence(f'b{i}{k}x', 8)}") for k in (0, 1)]
    got = {r.doc_id: r.text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i in range(len(passages)):
        assert got[10 * i] == rows[2 * i][1]
        assert got[10 * i + 1] == _sentence(f"a{i}1x", 8) + _sentence(f"b{i}1x", 8)


def test_an_empty_first_line_repeats_nothing():
    hashes = [mark for *_, mark in runs("\n" + _sentence("a", 12) + _sentence("b", 12))]
    assert len(hashes) == len(set(hashes)) == 1


def test_only_the_first_passage_stays(spark):
    draw = random.Random(5)
    passage = _prose(draw, 12)
    rows = [(i, f"{_prose(draw, 6)}\n{passage}\n{_prose(draw, 6)}", i, "x") for i in range(5, 40)]
    rows += [(100 + i, _prose(draw, 20), i, "x") for i in range(20)]
    rows += [(200, f"{rows[-1][1]} {rows[-1][1]}", 0, ""), (201, None, None, None), (202, "", None, None)]
    rows += [(None, "short. text.", 1, None), (203, "The. And. Of. " * 3, 1, None), (204, "The. And. Of. " * 3, 1, None)]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)

    seen, removed = set(), {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        removed[doc_id] = set()
        for start, end, mark in runs(text):
            if mark in seen:
                removed[doc_id] |= set(range(start, end))
            seen.add(mark)
    for doc_id, text, *_ in rows:
        if text is None or doc_id is None:
            assert got[doc_id].text == text
            continue
        kept = [s for i, s in enumerate(sentences(text)) if i not in removed[doc_id]]
        assert got[doc_id].text == "".join(kept)
        assert got[doc_id].removed_sentences == len(removed[doc_id])
    assert passage in got[5].text and all(passage[-60:] not in got[i].text for i in range(6, 40))
    assert all(not got[i].removed_spans for i in range(100, 119))


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0
