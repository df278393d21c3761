"""Connected components, and comparison of large groups in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage


def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the same ids as the given ones, at most one for each id and
    million edges: from every id to the least that it is joined to."""
    for table in _gather(batches, 1_000_000):
        ids, code = np.unique(np.concatenate([c.to_numpy(zero_copy_only=False) for c in table.columns]), return_inverse=True)
        root = local_components(len(ids), *np.split(code, 2))
        tied = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[tied], table["a"].type), pa.array(ids[root[tied]], table["a"].type)], names=["a", "b"])


def _gather(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(some).combine_chunks()
            some, size = [], 0
    if size:
        yield pa.Table.from_batches(some).combine_chunks()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (columns ``a, b``).

    The component is the smallest id that can be reached.  Each round takes
    over the least label next door and then the label of the label, so chains
    shrink by half.  Rows stay as many as ids and edges.  Edges that say nothing new
    are dropped first, in each task by itself.
    """
    kind = edges.schema["a"].dataType.simpleString()
    few = cut_lineage(edges.where("a <> b").select("a", "b").repartition("a").mapInArrow(thin_out, f"a {kind}, b {kind}"))
    # Every id is its own neighbour too, so one pass finds its old label and its new one.
    both = cut_lineage(few.select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
        F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("edge")).select("edge.*").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")))
    changed = True
    while changed:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("component"), F.min("component").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = cut_lineage(near.join(jump, "next", "left").select(
            "id", "component", F.least("next", "far").alias("next")))
        changed = not moved.where("next <> component").isEmpty()
        labels = moved.select("id", F.col("next").alias("component"))
    return labels


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least place that each of n places is linked to, directly or not."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def deal_tiles(members: DataFrame, group: str, key: str, tile: int, bucket_rows: int,
               size: str | None = None) -> DataFrame:
    """Deal the members of groups to tasks so that every two of a group meet once.

    Groups of up to ``tile`` members share buckets.  A larger group is cut into
    tiles by a hash of ``key``; a row goes to every task that compares its tile
    with another.  Adds ``task`` (the key to group by), ``side_a`` and
    ``side_b``: a task compares rows of side a with rows of side b.  ``size`` names
    a column with the number of members of the row's group; without it they are
    counted, which takes a shuffle and a join.
    """
    buckets = max(1, (members.count() // bucket_rows))
    if size is None:
        size, members = "_n", members.join(members.groupBy(group).agg(F.count("*").alias("_n")), group)
    known = members.withColumn("_tiles", F.when(F.col(size) > tile, F.ceil(2 * F.col(size) / tile).cast("int")).otherwise(1))
    known = known.withColumn("_own", F.pmod(F.xxhash64(key), "_tiles").cast("int"))
    dealt = known.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    shared = F.concat(F.lit("b"), F.pmod(F.xxhash64(group), F.lit(buckets)).cast("string"))
    own = F.concat_ws(":", F.col(group).cast("string"), F.least("_own", "_other").cast("string"),
                      F.greatest("_own", "_other").cast("string"))
    return dealt.withColumns({
        "task": F.when(F.col("_tiles") == 1, shared).otherwise(own),
        "side_a": F.col("_own") <= F.col("_other"), "side_b": F.col("_own") >= F.col("_other")}).drop(
            size, "_tiles", "_own", "_other")
