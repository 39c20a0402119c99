"""Phrase counts and collocations against plain Python over small made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from inkwell.llm import phrases
from inkwell.llm.double_array import DoubleArrayTrie


def _brute_force(rows, least, top, inside=80):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            score, _, left, right = min(
                (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            covered = any(
                100 * b >= inside * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in found.items() if len(q) > len(p)
            )
            if not covered:
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def _texts():
    draw = random.Random(3)
    words = ["New", "york", "new", "a", "b", "Ünï", "日本", "\x01", "x" * 40]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r", "!?"]
    rows = [("".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60))), draw.choice(["en", "de", None]))
            for _ in range(300)]
    return rows + rows[:5] + [(None, "en"), ("", None), ("to be or not to be " * 400, "long"), (" , . ", "none")]


@pytest.mark.parametrize("block", [phrases.BLOCK, 64])
def test_collocations_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    rows = _texts()
    documents = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, phrase string")
    for least, top in ((30, 2000), (5, 20)):
        got = phrases.collocations(documents.repartition(3), least, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == _brute_force(rows, least, top)


def test_several_tries(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_BYTES", 500)
    rows = _texts()
    documents = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(documents, 10).collect())) == _brute_force(rows, 10, 2000)


def test_tries_are_laid_out_by_tasks(spark, monkeypatch):
    driver = os.getpid()

    def laid_out(keys):
        assert os.getpid() != driver, "the phrases must not come together in the driver"
        return DoubleArrayTrie(keys)

    monkeypatch.setattr(phrases, "DoubleArrayTrie", laid_out)
    rows = _texts()
    documents = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(documents, 10).collect())) == _brute_force(rows, 10, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_holds_crowded_nodes():
    keys = sorted({bytes([a, b]) for a in range(33, 256) for b in range(33, 256)} | {b"!", b"a b c"})
    trie = DoubleArrayTrie(keys)
    assert [int(trie.number[trie.walk(k)]) for k in keys] == list(range(len(keys)))
    assert trie.walk(b"a c") is None and trie.walk(b"") == 0
    text = np.frombuffer(b"! a b c\n!\na b\n", np.uint8)
    assert dict(zip(keys, trie.count(text, np.array([0, 2, 4, 6, 8, 10, 12])).tolist()))[b"!"] == 2
