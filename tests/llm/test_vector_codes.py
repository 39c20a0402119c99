"""Vector codes against plain Python over small made-up vectors."""

import hashlib
import math
import random

import numpy as np

from inkwell.llm.queries import vector_code_table
from inkwell.llm.vector_codes import compress, distances

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


def _brute_force(rows, parts=8, entries=16, rounds=6):
    kept = sorted(
        (i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda e: (apart(v, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [[] for _ in book]
            for _, v, _ in kept:
                near[nearest(cut(v, p), book)].append(cut(v, p))
            books[p] = [[sum(c) // len(n) for c in zip(*n)] if n else old for n, old in zip(near, book)]
    codes = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v, _ in kept}
    errors = {i: sum(apart(cut(v, p), books[p][codes[i][p]]) for p in range(parts)) for i, v, _ in kept}
    labels = {i: sum(errors[j] for j, _, other in kept if other == label) for i, _, label in kept}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {
        (i, "".join(f"{c:02x}" for c in codes[i]), errors[i], labels[i], hashlib.sha256(numbers.encode()).hexdigest())
        for i in codes
    }


def _rows(count):
    draw = random.Random(7)
    rows = [(i, [draw.choice([-0.5, 0.25, draw.gauss(0, 0.3)]) for _ in range(16)], draw.choice([None, 0, 1]), "x")
            for i in range(count)]
    return rows + [(i + count, v, 1, None) for i, (_, v, _, _) in enumerate(rows[:5])]  # repeated vectors


def test_distances():
    vectors, entries = np.array([[1, -2], [3, 4], [1, 4]]), np.array([[0, 0], [3, 4]])
    assert distances(vectors, entries).tolist() == [[5, 40], [25, 0], [17, 4]]


def test_query_matches_brute_force(spark, tmp_path):
    bad = [(-3, None, 1, ""), (-2, [0.0] * 15 + [math.nan], 1, ""), (-1, [math.inf] * 16, 1, ""),
           (-5, [None] + [0.0] * 15, 0, ""), (-4, [], 1, "")]
    for name, rows in {"many": _rows(150) + bad, "few": _rows(3) + bad}.items():
        spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = vector_code_table(spark, f"{tmp_path}/{name}")
        assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert {tuple(r) for r in got.collect()} == _brute_force([r for r in rows if r[1] != []])


def test_no_vectors(spark):
    codes, codebooks = compress(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert codes.count() == 0 and codebooks.size == 0
