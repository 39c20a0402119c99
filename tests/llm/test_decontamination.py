"""Benchmark items in documents against comparing every window."""

import random
from collections import Counter

import pytest

from inkwell.llm import decontamination
from inkwell.llm.decontamination import find_benchmark_items, without_benchmark_items, words_of

DOCUMENTS = "doc_id bigint, text string, item_id string, similarity int"


def _alike(a, b, width):
    def shingles(words):
        return Counter(tuple(words[i : i + width]) for i in range(max(0, len(words) - width + 1)))

    a, b = shingles(a), shingles(b)
    return (a & b).total() / ((a | b).total() or 1)


def _expected(documents, items):
    found = {}
    for doc_id, text, *_ in documents:
        for item_id, item in items:
            words, item = words_of(text), words_of(item)
            width = min(5, len(item))
            size = min(len(item), len(words))
            if item and size:
                best = max(_alike(words[i : i + size], item, width) for i in range(len(words) - size + 1))
                if best >= 0.8:
                    found[doc_id, item_id] = best
    return found


@pytest.fixture(scope="module")
def case():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]

    def some(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(some(draw.randint(6, 60)))) for i in range(25)] + [(90, "Two Words"), (91, ""), (92, None)]
    documents = []
    for i in range(240):
        words = some(draw.randint(0, 80))
        if i % 2:
            leak = draw.choice(items[:25])[1].upper().split()
            for _ in range(i % 4):
                leak[draw.choice((0, -1, len(leak) // 2))] = "changed"
            words[10:10] = leak[: len(leak) - i % 3]
        documents.append((i, ", ".join(words), "x", 1))
    documents += [(900, None, None, None), (901, "", None, None), (902, "these two words!", None, None), (None, items[0][1], "", 1)]
    return documents, items


def test_every_item_is_found(spark, monkeypatch, case):
    documents, items = case
    expected = _expected(documents, items)
    assert len(expected) > 40
    rows, benchmark = spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, "item_id int, text string")
    for at_once in (20_000, 7):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        got = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(rows, benchmark).collect()}
        assert got == pytest.approx(expected)
    clean = without_benchmark_items(rows, benchmark)
    assert clean.columns == rows.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in documents} - {d for d, _ in expected}


def test_empty_tables(spark, case):
    rows, none = spark.createDataFrame(case[0], DOCUMENTS), spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark_items(rows, none).count() == 0
    assert without_benchmark_items(rows, none).count() == len(case[0])
    assert find_benchmark_items(rows.limit(0), spark.createDataFrame(case[1], none.schema)).count() == 0
