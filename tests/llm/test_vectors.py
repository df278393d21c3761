import numpy as np

from lanestat.llm import vector_links
from lanestat.llm.vector_links import ShardGraph, audit_recall, link_vectors


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)


def brute_force(vectors, similarity=0.95):
    def unit(v):
        x = np.array([] if v is None else [np.nan if i is None else i for i in v], np.float32).astype(float)
        ok = len(x) and np.isfinite(x).all() and x.any()
        return x / np.linalg.norm(x) if ok else None
    units = [unit(v) for v in vectors]
    near = np.array([[i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= similarity
                      for j, b in enumerate(units)] for i, a in enumerate(units)])
    least = np.arange(len(units))
    for _ in units:
        least = np.array([min([least[i], *least[near[i]]]) for i in range(len(units))])
    return [(int(row.sum()), int(c), i == c) for i, (row, c) in enumerate(zip(near, least))]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 60)
    rnd = np.random.RandomState(4)
    base = rnd.normal(size=(60, 16))
    vectors = [b + rnd.normal(size=16) * 0.02 for b in base for _ in range(rnd.randint(1, 4))]
    vectors += [base[0] + rnd.normal(size=16) * 0.05 for _ in range(150)]  # a group of several tiles
    vectors += [vectors[3]] * 5 + [2 * vectors[3]] + [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0], [2.0], []]
    rows = table(spark, vectors)
    links = link_vectors(rows)
    assert [tuple(r)[1:] for r in sorted(links.collect())] == brute_force(vectors)
    assert audit_recall(rows, links, every=7) == 1.0


def test_search_reaches_neighbouring_tight_clusters():
    rnd = np.random.RandomState(6)
    centre = rnd.normal(size=32)
    centres = [centre, centre + rnd.normal(size=32) * 0.2, rnd.normal(size=32)]
    x = np.array([c + rnd.normal(size=32) * 0.01 for c in centres for _ in range(60)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = x @ x.T >= 0.95
    np.fill_diagonal(true, False)
    assert true[:60, 60:120].all()
    a, b = ShardGraph(x).search(np.arange(len(x)), 0.95)
    assert sorted(zip(a, b)) == list(zip(*np.nonzero(true)))


def test_large_group_of_near_copies_stays_whole(spark):
    rnd = np.random.RandomState(7)
    x = (rnd.normal(size=64) + rnd.normal(size=(4_000, 64)) * 0.2).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert true.mean() > 1_000
    assert [r.n_links for r in link_vectors(table(spark, x)).orderBy("vec_id").collect()] == true.tolist()


def test_empty_table(spark):
    assert link_vectors(table(spark, [[1.0]]).where("false")).count() == 0
