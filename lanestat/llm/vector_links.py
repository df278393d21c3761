"""Near-duplicate vectors through a flat graph, built and searched in shards.

Clusters are fitted on a bounded sample, and every vector is indexed in its
two nearest ones, so that close vectors meet in at least one.  Clusters that part
close vectors of the sample are joined to one shard.  Each shard
builds a graph: going from near to far, every vector keeps those others to which
no kept one is closer than itself, and edges run both ways.  So from any vector
some edge leads closer to any other.  A search walks greedily from the shard's
medoid towards the query, then widens from there and from the query's own place
over all vectors that a path to one in range can pass.  Every
link is verified in double precision.  ``audit_recall`` compares the links with
a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage
from lanestat.llm.components import connected_components, deal_tiles, local_components

SIMILARITY = 0.95
SAMPLE = 20_000
SHARD = 400
TILE = 800
BUCKET_ROWS = 1_500

VECTORS = "vec_id long, vector binary"
LINKS = "vec_id long, n_links long, root long"


def unit_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and unit vectors as doubles; null for vectors without a direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                items = value.as_py()
                x = None if not items or None in items else np.array(items, float)
                if x is not None:
                    top = np.abs(x).max()
                    x = x / top if np.isfinite(x).all() and top > 0 else None
                out.append(None if x is None else (x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "vector"])
    return rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(run, VECTORS)


def join_clusters(x: np.ndarray, centre: np.ndarray, similarity: float) -> np.ndarray:
    """The shard of every cluster: one for all clusters that part vectors in range."""
    two = np.concatenate([np.argsort(-(x[low:low + 512] @ centre.T), axis=1)[:, :2] for low in range(0, len(x), 512)])
    parted = np.zeros((len(centre), len(centre)), bool)
    for low in range(0, len(x) if len(centre) > 2 else 0, 512):
        a, b = np.nonzero(x[low:low + 512] @ x.T >= similarity)
        a, b = two[low + a], two[b]
        apart = (a[:, 0] != b[:, 0]) & (a[:, 0] != b[:, -1]) & (a[:, -1] != b[:, 0]) & (a[:, -1] != b[:, -1])
        parted[a[apart, 0], b[apart, 0]] = True
    return local_components(len(centre), *np.nonzero(parted))


def fit_centres(vectors: DataFrame, number: int, similarity: float, sample: int = SAMPLE,
                steps: int = 6) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Centres and their shards, apart for each dimension: spherical k-means on
    at most ``sample`` vectors."""
    rows = vectors.orderBy(F.xxhash64("vector"), "vec_id").limit(sample).select("vector").collect()
    centres = {}
    for size in {len(r.vector) for r in rows}:
        x = np.stack([np.frombuffer(r.vector) for r in rows if len(r.vector) == size])
        centre = x[:max(1, min(number, len(x) // 8))].copy()
        for _ in range(steps):
            nearest = (x @ centre.T).argmax(axis=1)
            total = np.zeros_like(centre)
            np.add.at(total, nearest, x)
            norm = np.linalg.norm(total, axis=1, keepdims=True)
            centre = np.where(norm > 1e-9, total / np.maximum(norm, 1e-9), centre)
        centres[size] = centre, join_clusters(x, centre, similarity)
    return centres


class ShardGraph:
    """Pruned neighbour graph over the vectors of one shard."""

    def __init__(self, x: np.ndarray):
        self.x, n = x, len(x)
        self.medoid = int((x @ x.mean(axis=0)).argmax())
        near = x @ x.T
        np.fill_diagonal(near, -2)
        left, rows = near.copy(), np.arange(n)
        starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(rows):
            best = left.argmax(axis=1)
            some = left[np.arange(len(rows)), best] > -2
            left, rows, best = left[some], rows[some], best[some]
            starts.append(rows)
            ends.append(best)
            # Drop the chosen one and those that it is closer to.
            left[near[best] > near[rows]] = -2
            left[np.arange(len(rows)), best] = -2
        a, b = np.concatenate(starts), np.concatenate(ends)
        edges = np.unique(np.concatenate([a * n + b, b * n + a]))
        self.to = edges % n
        self.first = np.searchsorted(edges // n, np.arange(n + 1))

    def _next(self, query: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every step from the given places."""
        count = self.first[at + 1] - self.first[at]
        place = np.repeat(self.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(query, count), self.to[place]

    def _near(self, query: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.empty(len(query))
        for low in range(0, len(query), 50_000):
            part = slice(low, low + 50_000)
            out[part] = np.einsum("ij,ij->i", self.x[query[part]], self.x[at[part]])
        return out

    def search(self, queries: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """All found pairs of a query and another vector in range."""
        n = len(self.x)
        at = np.full(len(queries), self.medoid)
        best = self._near(queries, at)
        moving = np.arange(len(queries))
        while len(moving):
            who, to = self._next(moving, at[moving])
            near = self._near(queries[who], to)
            order = np.lexsort((-near, who))
            first = order[np.unique(who[order], return_index=True)[1]]
            better = first[near[first] > best[who[first]]]
            at[who[better]], best[who[better]] = to[better], near[better]
            moving = who[better]
        # Every step of a path comes closer to its end, so a path to a vector in
        # range stays within twice that distance; the cosine falls with its square.
        widest = 1 - 4 * (1 - similarity)
        seen = np.zeros((len(queries), n), bool)
        own = np.arange(len(queries))
        who, to = np.concatenate([own, own]), np.concatenate([queries, at])
        found = []
        while len(who):
            new = np.zeros_like(seen)
            new[who, to] = True
            who, to = np.nonzero(new & ~seen)
            seen[who, to] = True
            near = self._near(queries[who], to)
            link = (near >= similarity) & (queries[who] != to)
            found.append((queries[who[link]], to[link]))
            wide = (near >= widest) | (queries[who] == to)
            who, to = self._next(who[wide], to[wide])
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 similarity: float = SIMILARITY) -> DataFrame:
    """Links of every vector: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine is at least ``similarity``.  Null and
    zero vectors and those with null or non-finite components link with
    nothing; vectors of different length never link.  Equal vectors are
    compared once and counted as often as they occur.  ``component_id`` is the
    least id that links lead to.  An empty table gives an empty result.
    """
    units = cut_lineage(unit_vectors(rows, id_col, vector_col))
    equal = cut_lineage(units.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    centres = fit_centres(equal, max(1, equal.count() // SHARD), similarity)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column(0):
                x = np.frombuffer(vector.as_buffer())
                if len(x) * 8 in centres:
                    centre, shards = centres[len(x) * 8]
                    out.append([(len(x) << 32) + int(c) for c in np.unique(shards[np.argsort(-(centre @ x))[:2]])])
                else:
                    out.append([len(x) << 32])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))],
                                             names=["vector", "vec_id", "copies", "shards"])

    placed = equal.mapInArrow(shard, "vector binary, vec_id long, copies long, shards array<long>")
    members = cut_lineage(placed.withColumn("shard", F.explode("shards")))

    def link(table: pa.Table) -> pa.Table:
        get = lambda n: table[n].to_numpy()
        name, copies, group, side_a, side_b = map(get, ("vec_id", "copies", "shard", "side_a", "side_b"))
        shards = table["shards"].to_pylist()
        low, high = np.array([s[0] for s in shards]), np.array([s[-1] for s in shards])
        links, pairs = np.zeros(len(name), np.int64), [(np.zeros(0, np.int64),) * 2]
        order = np.argsort(group, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            graph = ShardGraph(np.stack([np.frombuffer(table["vector"][int(i)].as_buffer()) for i in part]))
            for at in range(0, len(part), 256):
                a, b = graph.search(np.arange(at, min(at + 256, len(part))), similarity)
                a, b = part[a], part[b]
                # A pair belongs to the least shard that both are in, and there to
                # the task that compares their two tiles.
                common = np.where((low[a] == low[b]) | (low[a] == high[b]), low[a], high[a])
                both = side_a & side_b
                ours = (common == group[a]) & ((side_a[a] & side_b[b]) | (side_b[a] & side_a[b]))
                if not both[part].all():
                    ours &= ~(both[a] & both[b])
                np.add.at(links, a[ours], copies[b[ours]])
                pairs.append((a[ours], b[ours]))
        a, b = (np.concatenate(p) for p in zip(*pairs))
        return pa.table({"vec_id": name, "n_links": links, "root": name[local_components(len(name), a, b)]})

    dealt = deal_tiles(members, "shard", "vec_id", TILE, BUCKET_ROWS)
    linked = cut_lineage(dealt.groupBy("task").applyInArrow(link, LINKS))
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("linked"))
    reach = connected_components(linked.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    named = equal.join(counts, "vec_id", "left").join(reach.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return units.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def audit_recall(rows: DataFrame, links: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 similarity: float = SIMILARITY, every: int = 50, block: int = 2_000) -> float:
    """Share of the true links that were found, for the ids divisible by ``every``.

    The queries are compared with all rows, in blocks of queries.
    """
    units = cut_lineage(unit_vectors(rows, id_col, vector_col).where("vector is not null"))
    queries, true = units.where(F.col("vec_id") % every == 0), 0

    def count(some: dict[int, list[bytes]]):
        known = {size: np.stack([np.frombuffer(v) for v in vectors]) for size, vectors in some.items()}
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for vector in batch.column(1):
                    x = np.frombuffer(vector.as_buffer())
                    if len(x) in known:
                        total += int((known[len(x)] @ x >= similarity).sum())
            yield pa.RecordBatch.from_pydict({"n": pa.array([total], pa.int64())})
        return run

    def add(some: dict[int, list[bytes]]) -> int:
        return (units.mapInArrow(count(some), "n long").agg(F.sum("n")).first()[0] or 0) - sum(map(len, some.values())) if some else 0

    some: dict[int, list[bytes]] = {}
    for row in queries.toLocalIterator():
        some.setdefault(len(row.vector) // 8, []).append(row.vector)
        if sum(map(len, some.values())) >= block:
            true, some = true + add(some), {}
    true += add(some)
    found = links.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0] or 0
    return found / true if true else 1.0
