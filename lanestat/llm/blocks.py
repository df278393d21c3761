"""Text blocks and a census of fingerprints across them.

Repeated passages are found in passes over the same texts.  To keep the
passes cheap, documents are first packed into compressed blocks of a few
megabytes.  A pass turns each block into fingerprints; ``census`` routes them
by value, so that all equal ones meet in one task, and answers for each block
how often each of its fingerprints occurs in the corpus and whether one
stands in an earlier document.

A block sends each distinct fingerprint once, with its count.  A passage that
a third of all documents share therefore costs one entry a block, not one a
document.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from lanestat.session import work_dir

BLOCK_BYTES = 4_000_000
BUCKET_BYTES = 6_000_000

BLOCK_SCHEMA = "block long, doc_ids binary, sizes binary, payload binary"
KEY_SCHEMA = "block long, bucket int, keys binary, docs binary, counts binary"
ANSWER_SCHEMA = "block long, bucket int, totals binary, later binary"

U64 = np.uint64


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's checkpoint folder and go on from there."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def give_back_memory() -> None:
    """Return freed memory to the system; a worker that waits for its next task
    would keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def squeeze(data) -> bytes:
    return pa.Codec("zstd", 9).compress(pa.py_buffer(data), asbytes=True)


def unsqueeze(data: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(data, size, asbytes=True) if size else b""


def pack_bits(*masks: np.ndarray) -> bytes:
    return squeeze(np.packbits(np.concatenate(masks)).tobytes()) if sum(map(len, masks)) else b""


def unpack_bits(data: bytes, *lengths: int) -> list[np.ndarray]:
    n = sum(lengths)
    raw = np.frombuffer(unsqueeze(data, (n + 7) // 8), np.uint8)
    return np.split(np.unpackbits(raw, count=n).astype(bool), np.cumsum(lengths)[:-1])


class Block:
    """The texts of one block: one byte array and each document's place in it."""

    def __init__(self, doc_ids: bytes, sizes: bytes, payload: bytes):
        self.doc_ids = np.frombuffer(doc_ids, np.int64)
        self.sizes = np.frombuffer(sizes, np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.raw = unsqueeze(payload, int(self.sizes.sum()))
        self.data = np.frombuffer(self.raw, np.uint8)


def pack_documents(docs: DataFrame, id_col: str, text_col: str,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents as blocks of about ``block_bytes``; a longer text gets its own.

    A null text counts as an empty one.  The blocks are checkpointed: later
    passes must see the same ones even when executors are lost.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=ids.__getitem__)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()),
                "doc_ids": [np.array([ids[i] for i in order], np.int64).tobytes()],
                "sizes": [np.array([len(texts[i]) for i in order], np.int64).tobytes()],
                "payload": [squeeze(b"".join(texts[i] for i in order))]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                if ids and size + len(text) > block_bytes:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc_id.as_py())
                texts.append(text)
                size += len(text)
        if ids:
            yield block()
        ids, texts = [], []
        give_back_memory()

    return cut_lineage(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
                       .mapInArrow(pack, BLOCK_SCHEMA))


def bucket_count(blocks: DataFrame) -> int:
    """Power of two that keeps the fingerprints of one bucket a few megabytes."""
    spark = blocks.sparkSession
    size = blocks.agg(F.sum(F.length("payload"))).first()[0] or 0
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // BUCKET_BYTES)
    return 1 << max(0, least - 1).bit_length()


class Keys:
    """The distinct fingerprints of a block, in the order in which it sends them."""

    def __init__(self, values: np.ndarray):
        self.values, self.first, self.inverse, self.counts = np.unique(
            values, return_index=True, return_inverse=True, return_counts=True)

    def rows(self, block: int, docs: np.ndarray, buckets: int) -> pa.RecordBatch:
        """One row for each bucket that gets fingerprints; ``docs``: document
        of each fingerprint's first occurrence."""
        shift = U64(64 - (buckets.bit_length() - 1))
        bucket = (self.values >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(self.values), np.int64)
        edges = np.searchsorted(bucket, np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(edges))
        cut = lambda a: [a[edges[b]:edges[b + 1]].tobytes() for b in full]
        return pa.RecordBatch.from_pydict({
            "block": pa.array([block] * len(full), pa.int64()), "bucket": pa.array(full, pa.int32()),
            "keys": pa.array(cut(self.values), pa.binary()),
            "docs": pa.array([_narrow(docs[edges[b]:edges[b + 1]]) for b in full], pa.binary()),
            "counts": pa.array(cut(self.counts.astype(np.uint32)), pa.binary())})

    def answers(self, found: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Of each fingerprint given to the constructor: its occurrences in the
        corpus, and whether one stands earlier (in the block or elsewhere)."""
        if not len(self.values):
            return np.zeros(0, np.int64), np.zeros(0, bool)
        found = sorted(found, key=lambda r: r["bucket"])
        totals = np.concatenate([np.frombuffer(r["totals"], np.uint32) for r in found])
        later = np.concatenate([np.frombuffer(r["later"], bool) for r in found])
        again = np.ones(len(self.inverse), bool)
        again[self.first] = False
        return totals[self.inverse], later[self.inverse] | again


def _narrow(docs: np.ndarray) -> bytes:
    """Document ids as their least one and small differences from it."""
    if not len(docs):
        return b""
    low = docs.min()
    rest = (docs - low).astype(U64)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or int(rest.max()) < 1 << (8 * w))
    return np.int64(low).tobytes() + bytes([width]) + rest.astype(f"u{width}").tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[8]}", offset=9).astype(np.int64) + np.frombuffer(data[:8], np.int64)


def state_row(block: int, state: bytes, buckets: int) -> pa.RecordBatch:
    """What a pass hands to the next one about its block.

    It travels with the fingerprints, in buckets below 0.
    """
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block], pa.int64()), "bucket": pa.array([-1 - hash(block) % buckets], pa.int32()),
        "keys": pa.array([state], pa.binary()), "docs": pa.array([None], pa.binary()),
        "counts": pa.array([None], pa.binary())})


def count_bucket(table: pa.Table) -> pa.Table:
    """All fingerprints of one bucket: sort them, count, find the earliest."""
    table = table.combine_chunks()
    if table["bucket"][0].as_py() < 0:
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": table["keys"], "later": table["docs"]})
    blobs = [np.frombuffer(x.as_buffer(), U64) for x in table["keys"]]
    lengths = [len(x) for x in blobs]
    keys = np.concatenate(blobs)
    docs = np.concatenate([_wide(x.as_py()) for x in table["docs"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
    source = np.repeat(table["block"].to_numpy(), lengths)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.minimum(np.add.reduceat(counts[order].astype(np.int64), starts), 2**32 - 1)[group]
    least_doc = np.minimum.reduceat(docs[order], starts)[group]
    is_least = docs[order] == least_doc
    least_block = np.minimum.reduceat(np.where(is_least, source[order], np.iinfo(np.int64).max), starts)[group]
    later = np.empty(len(keys), bool)
    later[order] = ~(is_least & (source[order] == least_block))
    ends = np.cumsum(lengths)
    cut = lambda a: pa.array([a[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())
    give_back_memory()
    return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": cut(totals), "later": cut(later)})


def census(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """``blocks`` with a column ``found``: the answers to the fingerprints of
    ``rows``, and the state row of the pass that made them."""
    found = rows.groupBy("bucket").applyInArrow(count_bucket, ANSWER_SCHEMA).groupBy("block").agg(
        F.collect_list(F.struct("bucket", "totals", "later")).alias("found"))
    return blocks.join(found, "block", "left")


def each_block(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work(block id, Block, answers, state)`` to every block; it
    yields record batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                found = row.get("found") or []
                state = next((r["totals"] for r in found if r["bucket"] < 0), None)
                yield from work(row["block"], Block(row["doc_ids"], row["sizes"], row["payload"]),
                                [r for r in found if r["bucket"] >= 0], state)
                row = found = state = None
        give_back_memory()
    return df.mapInArrow(run, schema)
