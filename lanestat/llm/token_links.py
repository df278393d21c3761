"""Align the tokens of two tokenizers and count which ones go together.

Both tokenizers cut the same bytes.  Where their tokens end at the same byte, a
group ends; an A and a B token that share bytes are linked.  How often a pair of
ids is linked in the whole corpus tells which A id a B id mostly stands for.

The counting is external, in sorted runs:

1. A task aligns its documents, a few megabytes at a time.  It keeps what each
   document uses of each pair, and the pairs of a whole section of documents as
   one run for every bucket: sorted by B id, then A id, and compressed.
2. Each bucket merges its runs with a heap and counts every pair.  As equal B ids
   follow each other, their highest counts fall out on the way.  The totals go
   back to the sections that asked.
3. Each section adds up the totals for its documents.

A pair that stands in every document costs one entry a section, and a frequent B
id is spread over all buckets.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage, squeeze
from lanestat.llm.rolling import mix

# Bytes of text that are aligned at once, and that share runs.
BLOCK_BYTES = 2_000_000
SECTION_BYTES = 200_000_000
BUCKET_BYTES = 8_000_000
# Keys of a run that the merge takes up at once.
CHUNK = 1 << 16

U64 = np.uint64
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCS = "array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>>"
RUNS = f"section long, bucket int, docs {_DOCS}, pairs binary, uses binary"
TOTALS = "section long, bucket int, pairs binary, totals binary, ids array<int>, highest array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary from a ``tokenizers`` file.

    Ids must follow the order of merges; ``tiktoken`` then gives the same ids in
    a fraction of the time.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, text)): i for text, i in spec["model"]["vocab"].items() if i not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][text] for text in merged]
        if order != sorted(order) or spec.get("normalizer"):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for text, i in ranks.items():
            self.bytes[i] = text
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokens:
    """A ``sentencepiece`` model; it puts a space before the text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = self.model.id_to_piece(list(range(size)))
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class Aligner:
    """Token groups and links of texts under two tokenizers."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteTokens(a_path), PieceTokens(b_path)
        self.lengths = [np.array([len(x) for x in t.bytes]) for t in (self.a, self.b)]
        self.size = max(len(self.a.bytes), len(self.b.bytes))
        self.words = [b"%d%s" % (i, end) for end in (b",", b"|", b";") for i in range(self.size)]

    def _ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both; none unless the tokens of each give back the text."""
        if text:
            a, b, raw = self.a.encode(text), self.b.encode(text), b" " + text.encode()
            if all(b"".join(map(t.bytes.__getitem__, ids)) == raw for t, ids in ((self.a, a), (self.b, b))):
                return a, b
        return [], []

    def align(self, texts: list[str | None]):
        """Per text its counts (see ``COUNTS``) and the digest of its groups; then
        of every link its text and its pair, the B id in the upper half."""
        found = [self._ids(text) for text in texts]
        a, b = (np.array([i for f in found for i in f[side]], np.int64) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        # Number of tokens that end before each byte; texts end together, so nothing spans two of them.
        n = int(a_ends[-1]) + 1 if len(a) else 1
        is_a, is_b = np.zeros(n, bool), np.zeros(n, bool)
        is_a[a_ends], is_b[b_ends] = True, True
        before_a, before_b = np.cumsum(is_a) - is_a, np.cumsum(is_b) - is_b
        both = np.flatnonzero(is_a & is_b)
        # Every stretch between two ends lies in one token of each side: one link.
        cuts = np.flatnonzero(is_a | is_b)
        pairs = (b[before_b[cuts]].astype(U64) << U64(32)) | a[before_a[cuts]].astype(U64)
        tokens = [np.cumsum([0, *(len(f[side]) for f in found)]) for side in (0, 1)]
        edges = np.concatenate([[0], a_ends])[tokens[0]]
        counts = np.stack([np.diff(tokens[0]), np.diff(tokens[1]), np.diff(np.searchsorted(both, edges, "right")),
                           np.diff(np.searchsorted(cuts, edges, "right"))], axis=1)
        owner = np.repeat(np.arange(len(texts)), counts[:, 3])
        return counts, self._digests(a, b, a_ends, b_ends, both, tokens), owner, pairs

    def _digests(self, a, b, a_ends, b_ends, both, tokens) -> list[str]:
        """Digests of the groups as text, ``a1,a2|b1;a3|b2``."""
        group_a, group_b = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        first_b = np.searchsorted(group_b, np.arange(len(both) + 1))
        next_a = np.searchsorted(group_a, np.arange(1, len(both) + 1))
        last = lambda ends, group: ends == both[group]
        words = np.empty(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + first_b[group_a]] = a + self.size * last(a_ends, group_a)
        words[np.arange(len(b)) + next_a[group_b]] = b + 2 * self.size * last(b_ends, group_b)
        text = list(map(self.words.__getitem__, words.tolist()))
        ends = (tokens[0] + tokens[1]).tolist()
        return [hashlib.sha256(b"".join(text[low:high])[:-1]).hexdigest() if high > low else ""
                for low, high in zip(ends[:-1], ends[1:])]


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of unsigned numbers, sorted ones as differences, in byte planes."""
    data = b"".join(np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns)
    return np.array([len(columns), len(columns[0])], "<i8").tobytes() + (squeeze(data) if data else b"")


def _unpack(data: bytes) -> list[np.ndarray]:
    number, size = np.frombuffer(data, "<i8", 2)
    if not size:
        return [np.zeros(0, U64)] * number
    raw = pa.Codec("zstd").decompress(data[16:], int(8 * number * size), asbytes=True)
    planes = np.frombuffer(raw, np.uint8).reshape(number, 8, size)
    return [np.ascontiguousarray(p.T).view("<u8").reshape(-1) for p in planes]


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values[:1] * 0)


def add_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def align_documents(docs: DataFrame, a_path: str, b_path: str, buckets: int) -> DataFrame:
    """Blocks of aligned documents (bucket -1) and the sorted runs of each section."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, section = Aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        ids, texts, size, total, known = [], [], 0, 0, []

        def row(bucket: int, docs: list, pairs: bytes, uses: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"section": section, "bucket": bucket, "docs": docs, "pairs": pairs,
                                                "uses": uses}], schema=layout)

        def block() -> pa.RecordBatch:
            counts, digests, owner, pairs = aligner.align(texts)
            keys, place = np.unique(pairs, return_inverse=True)
            known.append((keys, np.bincount(place, minlength=len(keys)).astype(np.int64)))
            uses, times = np.unique((owner.astype(U64) << U64(32)) | place.astype(U64), return_counts=True)
            rows = [{"doc_id": i, **dict(zip(COUNTS, c)), "groups_sha256": d} for i, c, d in zip(ids, counts.tolist(), digests)]
            return row(-1, rows, _pack(_steps(keys)), _pack(_steps(uses), times))

        def runs() -> Iterator[pa.RecordBatch]:
            keys, counts = add_counts(*map(np.concatenate, zip(*known)))
            bucket = (mix(keys) % U64(buckets)).astype(np.int64)
            for b in np.unique(bucket).tolist():
                yield row(b, [], _pack(_steps(keys[bucket == b])), _pack(counts[bucket == b]))

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= BLOCK_BYTES:
                    yield block()
                    if len(known) > 8:
                        known[:] = [add_counts(*map(np.concatenate, zip(*known)))]
                    ids, texts, size, total = [], [], 0, total + size
                    if total >= SECTION_BYTES:
                        yield from runs()
                        section, total, known = section + 1, 0, []
        if ids:
            yield block()
        if known:
            yield from runs()

    layout = pa.schema([("section", pa.int64()), ("bucket", pa.int32()), ("docs", pa.list_(pa.struct(
        [("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string())]))),
        ("pairs", pa.binary()), ("uses", pa.binary())])
    return docs.mapInArrow(run, RUNS)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Merge sorted runs of keys and counts.

    A heap names the run whose next chunk ends first; up to there the keys of all
    runs are complete.  Yields those keys with their totals, and for each run the
    totals of its own ones.
    """
    at = [0] * len(runs)
    heap = [(int(keys[:CHUNK][-1]), i) for i, (keys, _) in enumerate(runs) if len(keys)]
    heapq.heapify(heap)
    while heap:
        end = U64(heap[0][0])
        spans = [(low, low + int(np.searchsorted(keys[low:low + CHUNK], end, "right"))) for low, (keys, _) in zip(at, runs)]
        parts = [keys[low:high] for (low, high), (keys, _) in zip(spans, runs)]
        keys, totals = add_counts(np.concatenate(parts), np.concatenate([c[low:high] for (low, high), (_, c) in zip(spans, runs)]))
        yield keys, totals, [totals[np.searchsorted(keys, part)] for part in parts]
        at = [high for _, high in spans]
        while heap and heap[0][0] <= end:
            _, i = heapq.heappop(heap)
            if at[i] < len(runs[i][0]):
                heapq.heappush(heap, (int(runs[i][0][at[i]:at[i] + CHUNK][-1]), i))


def count_pairs(table: pa.Table) -> pa.Table:
    """Totals of the pairs of one bucket for each run, and the highest of each B id."""
    runs = [(np.cumsum(_unpack(p)[0], dtype=U64), _unpack(c)[0].astype(np.int64))
            for p, c in zip(table["pairs"].to_pylist(), table["uses"].to_pylist())]
    answers, highest = [[] for _ in runs], {}
    for keys, totals, parts in merge_runs(runs):
        ids = (keys >> U64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        for i, top in zip(ids[first].tolist(), np.maximum.reduceat(totals, first).tolist()):
            highest[i] = max(top, highest.get(i, 0))
        for answer, part in zip(answers, parts):
            answer.append(part)
    n = len(runs)
    return pa.table({
        "section": table["section"], "bucket": table["bucket"], "pairs": table["pairs"],
        "totals": pa.array([_pack(np.concatenate(a)) for a in answers], pa.binary()),
        "ids": pa.array([list(highest)] + [[]] * (n - 1), pa.list_(pa.int32())),
        "highest": pa.array([list(highest.values())] + [[]] * (n - 1), pa.list_(pa.int64()))})


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups and links of every row under tokenizers A and B.

    ``a_path`` is a byte-level BPE file, ``b_path`` a sentencepiece model.  Returns
    one row for each row of ``docs``, whatever ids repeat or are null: ``doc_id``,
    the numbers of tokens, groups and links, ``n_best`` (links whose pair is the
    most frequent one of its B id in all documents), ``count_sum`` (how often the
    pairs of its links occur in all documents, added up) and ``groups_sha256``.
    Null and empty texts, and those that a tokenizer doesn't give back byte for
    byte, have no tokens.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    aligned = cut_lineage(align_documents(rows, a_path, b_path, buckets))
    runs, blocks = aligned.where("bucket >= 0"), aligned.where("bucket < 0")
    counted = cut_lineage(runs.select("section", "bucket", "pairs", "uses").groupBy("bucket").applyInArrow(count_pairs, TOTALS))
    # At most one row for each entry of B's vocabulary.
    highest = dict(counted.select(F.explode(F.arrays_zip("ids", "highest")).alias("x"))
                   .groupBy("x.ids").agg(F.max("x.highest")).collect())
    size = max(highest, default=0) + 1
    tops = np.zeros(size, np.int64)
    tops[list(highest)] = list(highest.values())

    def add_up(section: pa.Table) -> pa.Table:
        blocks, runs = section.filter(pc.field("bucket") < 0), section.filter(pc.field("bucket") >= 0)
        keys = [np.zeros(0, U64), *(np.cumsum(_unpack(p)[0], dtype=U64) for p in runs["pairs"].to_pylist())]
        totals = [np.zeros(0, np.int64), *(_unpack(t)[0].astype(np.int64) for t in runs["uses"].to_pylist())]
        order = np.argsort(np.concatenate(keys))
        keys, totals = np.concatenate(keys)[order], np.concatenate(totals)[order]
        out = []
        for docs, pairs, uses in zip(blocks["docs"].to_pylist(), blocks["pairs"].to_pylist(), blocks["uses"].to_pylist()):
            pairs = np.cumsum(_unpack(pairs)[0], dtype=U64)
            total = totals[np.searchsorted(keys, pairs)]
            best = total == tops[(pairs >> U64(32)).astype(np.int64)]
            use, times = _unpack(uses)
            use, times = np.cumsum(use, dtype=U64), times.astype(np.int64)
            owner, place = (use >> U64(32)).astype(np.int64), (use & U64(0xFFFFFFFF)).astype(np.int64)
            n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
            np.add.at(n_best, owner, times * best[place])
            np.add.at(count_sum, owner, times * total[place])
            out += [doc | {"n_best": n, "count_sum": c} for doc, n, c in zip(docs, n_best.tolist(), count_sum.tolist())]
        return pa.Table.from_pylist(out, schema=result)

    kinds = {"groups_sha256": pa.string()}
    result = pa.schema([(f.split()[0], kinds.get(f.split()[0], pa.int64())) for f in RESULT.split(", ")])
    answers = counted.select("section", "bucket", F.lit(None).cast(_DOCS).alias("docs"), "pairs", F.col("totals").alias("uses"))
    return blocks.unionByName(answers).groupBy("section").applyInArrow(add_up, RESULT)
