"""Compress vectors to short codes with small codebooks, one for each part.

Vectors are cut into equal parts, and every part is replaced by the number of the
nearest entry in its position's codebook.  The codebooks are fitted with Lloyd's
method over all vectors, in whole numbers, so that the result doesn't depend on
how rows are dealt to tasks.

Each block of vectors keeps a cover tree for every part position: a node stands
for all points within a radius, with their number and sum.  If its nearest entry
is nearer than any other by more than twice the radius, all of its points
belong to that entry and are taken over as a sum.  Only the other nodes descend,
and single points are compared exactly.  The trees are built once and serve all
rounds; a round sends sums alone, a few kilobytes a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components from here on could overflow when squared distances are added up.
LARGEST = 4096
BLOCK = 4_096
LEAF = 12

SUMS = "part int, entry int, place int, value long"


class CoverTree:
    """Points of one part position, nested in balls.

    ``order`` lists the points so that each node's are side by side.  ``nodes``
    holds a row for each node, level by level: its centre, radius, first and last
    place in ``order``, and its first child or -1.  Children lie side by side.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self.points, self.order, self.nodes = points, order, nodes
        centre, self.low, self.high, self.child = nodes[:, [0, 2, 3, 4]].astype(np.int64).T
        self.centre, self.radius = points[centre], nodes[:, 1]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
        self.sums = sums[self.high] - sums[self.low]
        inner = self.child >= 0
        self.last_child = np.full(len(nodes), -1)
        self.last_child[inner] = np.append(self.child[inner][1:], len(nodes))

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order, nodes, level = np.arange(len(points)), [], [(0, len(points), 0)]
        while level:
            following, base = [], len(nodes) + len(level)
            for low, high, centre in level:
                ids = order[low:high].copy()
                apart = _distance(points[ids], points[centre])
                split = len(ids) > LEAF and apart.max() > 0
                nodes.append((centre, apart.max(), low, high, base + len(following) if split else -1))
                reach = apart.max() / 2
                # Centres lie more than ``reach`` from each other; the node's own comes first.
                while split and len(ids):
                    near = apart <= reach
                    own, ids = ids[near], ids[~near]
                    order[low:low + len(own)] = own
                    following.append((low, low + len(own), centre))
                    low += len(own)
                    if len(ids):
                        centre = ids[0]
                        apart = _distance(points[ids], points[centre])
            level = following
        return cls(points, order, np.array(nodes, float))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point, the first of equally near ones, and
        the number and sum of each entry's points."""
        code = np.empty(len(self.points), np.int64)
        number, total = np.zeros(len(entries), np.int64), np.zeros_like(entries)
        at, single = np.array([0]), [np.zeros(0, np.int64)]
        while len(at):
            apart = np.sqrt(_squares(self.centre[at], entries))
            nearest, rows = apart.argmin(axis=1), np.arange(len(at))
            first = apart[rows, nearest]
            apart[rows, nearest] = np.inf
            # Distances are rounded, so a node needs a little more than its radius.
            sure = first + 2 * self.radius[at] < apart.min(axis=1) * (1 - 1e-9)
            whole, entry = at[sure], nearest[sure]
            size = self.high[whole] - self.low[whole]
            np.add.at(number, entry, size)
            np.add.at(total, entry, self.sums[whole])
            code[self.order[_ranges(self.low[whole], self.high[whole])]] = np.repeat(entry, size)
            at = at[~sure]
            leaves, at = at[self.child[at] < 0], at[self.child[at] >= 0]
            single.append(self.order[_ranges(self.low[leaves], self.high[leaves])])
            at = _ranges(self.child[at], self.last_child[at])
        single = np.concatenate(single)
        code[single] = _squares(self.points[single], entries).argmin(axis=1)
        np.add.at(number, code[single], 1)
        np.add.at(total, code[single], self.points[single])
        return code, number, total


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances as whole numbers, a column for each entry."""
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one after another."""
    size = high - low
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, label, vector``: finite vectors in whole numbers; null for those
    with very large components."""
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
    below = lambda top: F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < top))
    return rows.where(F.col("vector").isNotNull() & below(float("inf"))).withColumn(
        "vector", F.when(below(LARGEST), F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))))


def plant_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with the cover tree of every part position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, labels, values = batch.slice(at, BLOCK).columns
                data = values.flatten().to_numpy().astype("<i4")
                trees = [CoverTree.build(p) for p in split_parts(data, len(ids), parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([labels.to_pylist()], pa.list_(labels.type)),
                     pa.array([data.tobytes()], pa.binary()),
                     pa.array([[t.order.astype("<i4").tobytes() for t in trees]], pa.list_(pa.binary())),
                     pa.array([[t.nodes.tobytes() for t in trees]], pa.list_(pa.binary()))],
                    names=["ids", "labels", "vectors", "orders", "nodes"])
    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"ids array<bigint>, labels array<{label}>, vectors binary, orders array<binary>, nodes array<binary>")


def split_parts(data: np.ndarray, rows: int, parts: int) -> list[np.ndarray]:
    """The vectors' parts, an array for each position."""
    return list(np.ascontiguousarray(data.reshape(rows, parts, -1).transpose(1, 0, 2)).astype(np.int64))


def _trees(row: dict, parts: int) -> list[CoverTree]:
    points = split_parts(np.frombuffer(row["vectors"], "<i4"), len(row["ids"]), parts)
    return [CoverTree(p, np.frombuffer(o, "<i4"), np.frombuffer(n).reshape(-1, 5))
            for p, o, n in zip(points, row["orders"], row["nodes"])]


def improve(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round of Lloyd's method: every entry moves to the mean of its points,
    rounded down; an entry without any stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(books.shape[:2] + (1,), np.int64), np.zeros_like(books)
        for batch in batches:
            for row in batch.to_pylist():
                for part, tree in enumerate(_trees(row, len(books))):
                    _, n, t = tree.assign(books[part])
                    number[part, :, 0] += n
                    total[part] += t
        sums = np.concatenate([number, total], axis=2)
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel(), t) for x, t in (
            (part, pa.int32()), (entry, pa.int32()), (place, pa.int32()), (sums, pa.int64()))],
            names=["part", "entry", "place", "value"])

    # One number for each component of the codebooks.
    sums = np.zeros(books.shape[:2] + (books.shape[2] + 1,), np.int64)
    for part, entry, place, value in blocks.mapInArrow(run, SUMS).groupBy("part", "entry", "place").agg(F.sum("value")).collect():
        sums[part, entry, place] = value
    number = sums[:, :, :1]
    return np.where(number > 0, sums[:, :, 1:] // np.maximum(number, 1), books)


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector in the blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in ("ids", "vectors", "orders", "nodes")}
                trees = _trees(row, len(books))
                codes = np.stack([t.assign(b)[0] for t, b in zip(trees, books)], axis=1)
                error = sum(((t.points - b[c]) ** 2).sum(axis=1) for t, b, c in zip(trees, books, codes.T))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), batch.column("labels")[i].values,
                     pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()), pa.array(error, pa.int64())],
                    names=["vec_id", "label", "code", "error"])
    label = blocks.schema["labels"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` has two hex digits for each part, so ``entries`` is at most 256.
    ``error`` is the squared distance between a vector and what its code stands
    for, in units of 1/4096 squared; ``label_error`` is its sum over all vectors
    of the label, null labels together.

    Vectors that are null or hold null or non-finite components are dropped.  The
    codebooks begin with the vectors of the least ids (null ids last, equal ids by
    vector) and fit vectors of one length, that of the first which ``parts``
    divides.  Vectors of another length, and those with components of 4096 or more,
    keep their rows with a null code and error.  Equal rows are all kept.  An empty
    table gives an empty result.
    """
    vectors = whole_vectors(rows, id_col, vector_col, label_col)
    fits = F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0)
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    first = vectors.where(fits).orderBy(*by_id).select(F.size("vector")).first()
    size = first[0] if first else 0
    same = F.coalesce(fits & (F.size("vector") == size), F.lit(False))
    seeds = vectors.where(same).orderBy(*by_id).select("vector").limit(entries).collect()
    others = vectors.where(~same).select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                                         F.lit(None).cast("long").alias("error"))
    coded, name = others, digest(np.zeros(0, np.int64))
    if seeds:
        start = np.array([r.vector for r in seeds], np.int64)
        books = np.stack(split_parts(start, len(start), parts))
        blocks = cut_lineage(plant_trees(vectors.where(same), parts))
        for _ in range(rounds):
            books = improve(blocks, books)
        coded, name = encode(blocks, books).unionByName(others), digest(books)
    coded = cut_lineage(coded)
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))
