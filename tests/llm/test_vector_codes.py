import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from lanestat.llm import vector_codes
from lanestat.llm.vector_codes import CoverTree, compress_vectors


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Lloyd's method, one vector and one part at a time."""
    kept = [(i, [math.floor(4096 * float(x)) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    cut = lambda v: [v[k:k + len(v) // parts] for k in range(0, len(v), len(v) // parts)]
    pieces = [cut(v) for _, v, _ in kept]
    books = [[p[k] for p in pieces[:entries]] for k in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda k, p: min(range(len(books[k])), key=lambda e: (apart(p[k], books[k][e]), e))
    for _ in range(rounds):
        for k in range(parts):
            groups = defaultdict(list)
            for p in pieces:
                groups[nearest(k, p)].append(p[k])
            for e, group in groups.items():
                books[k][e] = [sum(column) // len(group) for column in zip(*group)]
    codes = [[nearest(k, p) for k in range(parts)] for p in pieces]
    errors = [sum(apart(p[k], books[k][c[k]]) for k in range(parts)) for p, c in zip(pieces, codes)]
    of_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        of_label[label] += error
    name = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for c in code), error, of_label[label], name)
            for (i, _, label), code, error in zip(kept, codes, errors)]


def table(spark, rows, parts=3):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label) for i, v, label in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(parts)


def test_codes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 70)
    rnd = np.random.RandomState(3)
    centres = rnd.normal(size=(12, 16)) * 0.3
    x = [(centres[rnd.randint(12)] + rnd.normal(size=16) * rnd.choice([0.001, 0.05])).astype(np.float32) for _ in range(300)]
    rows = [(1000 - i, v, [None, 1, 2][rnd.randint(3)]) for i, v in enumerate(x)]
    rows += [(2000 + i, x[5], 1) for i in range(40)]  # exact copies
    rows += [(1, None, 1), (2, [None] * 16, 1), (3, [float("nan")] * 16, 2), (4, [float("inf")] * 16, None)]
    got = sorted(tuple(r) for r in compress_vectors(table(spark, rows)).collect())
    assert got == sorted(brute_force(rows))


def test_fewer_vectors_than_entries_and_ties(spark):
    rows = [(i, [float(i % 2)] * 8, None) for i in range(5)]
    assert sorted(map(tuple, compress_vectors(table(spark, rows)).collect())) == sorted(brute_force(rows))


def test_odd_lengths_large_values_and_empty_table(spark):
    rows = [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (None, [0.25] * 8, 1), (3, [1.0] * 7, 1), (4, [], 2), (5, [1e9] * 8, 2)]
    got = {(r.vec_id, r.code is None, r.error, r.label_error) for r in compress_vectors(table(spark, rows)).collect()}
    assert got == {(1, False, 0, 0), (None, False, 0, 0), (3, True, None, 0), (4, True, None, None), (5, True, None, None)}
    assert compress_vectors(table(spark, rows).where("false")).collect() == []


@pytest.mark.parametrize("scale", [1, 30, 2000])
def test_tree_assigns_like_a_full_comparison(scale):
    rnd = np.random.RandomState(scale)
    points = (rnd.randint(-9, 9, size=(40, 4))[rnd.randint(40, size=900)] * scale + rnd.randint(-3, 4, size=(900, 4))).astype(np.int64)
    entries = points[rnd.randint(900, size=10)]
    code, number, total = CoverTree.build(points).assign(entries)
    want = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert code.tolist() == want.tolist()
    assert number.tolist() == np.bincount(want, minlength=10).tolist()
    assert all((total[e] == points[want == e].sum(axis=0)).all() for e in range(10))
