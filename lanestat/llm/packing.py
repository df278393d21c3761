"""Pack tokenised documents into training sequences of fixed length.

Best-fit decreasing: the longest piece goes first, each into the open
sequence it fills best.  Pieces of equal length are alike, so the plan is made
from the number of pieces of each length, not from the pieces.  That table has
at most ``capacity`` rows however large the corpus is, and the plan says for
every length which ranks go to which sequences.  Spark then ranks the pieces
of each length in parallel and looks up their places.
"""

from __future__ import annotations

import functools
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from lanestat.llm.blocks import cut_lineage, give_back_memory

CAPACITY = 4096
END_OF_TEXT = 1
PIECES = ("doc_id long, piece int, start long, length long, ids binary")
PLACES = "sequence_id long, offset long"
# Bytes of text, and words, that a task handles or remembers at once.
_TEXTS_AT_ONCE = 2_000_000
_WORDS_AT_ONCE = 1_000
_WORDS_KEPT = 500_000


@functools.cache
def split_after_letters() -> str:
    """Pattern of a stop or comma after a letter that stays one.

    Some letters turn into a letter and a mark in lower case or in composed form,
    and the mark is joined with what follows.
    """
    stays = lambda c: all(unicodedata.category(x)[0] == "L" for x in unicodedata.normalize("NFC", c.lower()))
    others = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L" and not stays(c))
    return rf"([^\P{{L}}{others}])([.,])"


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins across white space.

    The ids of a text are those of its words in order, so each distinct word
    is encoded once and then looked up.  Many words are encoded in one call,
    with a control character between them that is a token of its own.
    """

    MARK = "\x01"

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark_id,) = self._ids(self.MARK)
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.known: list[pa.Array] = [pa.array([], pa.large_binary())]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.MARK not in w]
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            ids = self._ids(f" {self.MARK} ".join(plain[at:at + _WORDS_AT_ONCE]))
            is_mark = ids == self.mark_id
            marks = np.flatnonzero(is_mark) - np.arange(is_mark.sum())
            ids = ids[~is_mark]
            self._store(np.concatenate([[0], marks, [len(ids)]]), ids.tobytes())
        for word in words:
            if self.MARK in word:
                ids = self._ids(word)
                self._store(np.array([0, len(ids)]), ids.tobytes())
                plain.append(word)
        self.codes.update(zip(plain, range(len(self.codes), len(self.codes) + len(plain))))
        self.known = [pa.concat_arrays(self.known)]

    def _store(self, edges: np.ndarray, data: bytes) -> None:
        self.known.append(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(4 * edges.astype(np.int64)), pa.py_buffer(data)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids end."""
        # Most letters never share a token with a stop or comma after them; a space
        # between leaves fewer distinct words.
        texts = pc.replace_substring_regex(texts.fill_null(""), split_after_letters(), r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if len(self.codes) > _WORDS_KEPT:
            self._forget()
        self._learn([w for w in distinct if w not in self.codes])
        codes = np.fromiter(map(self.codes.__getitem__, distinct), np.int32, len(distinct))
        # Only this batch's words, so that the lookups stay in the processor's cache.
        ids = self.known[0].take(pa.array(codes)).take(flat.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4
        data = np.frombuffer(ids.buffers()[2] or b"", "<u4")[:ends[-1]]
        return data, ends[np.cumsum(pc.list_value_length(words).to_numpy())]


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                    text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, in pieces of at most ``capacity``.

    A document is its ids followed by the end-of-text id, so an empty or null
    text is one piece with that id alone.  ``ids`` holds little-endian unsigned
    32-bit numbers.  Only documents longer than ``capacity`` are cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            for part in _parts(batch):
                ids, ends = encoder.encode(part.column(1))
                out, low = [], 0
                for doc_id, high in zip(part.column(0).to_pylist(), ends.tolist()):
                    tokens = np.append(ids[low:high], np.uint32(END_OF_TEXT)).astype("<u4")
                    out += [(doc_id, k, at, min(capacity, len(tokens) - at), tokens[at:at + capacity].tobytes())
                            for k, at in enumerate(range(0, len(tokens), capacity))]
                    low = high
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids"])
        encoder = None
        give_back_memory()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, PIECES)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about two megabytes of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // _TEXTS_AT_ONCE
    edges = np.flatnonzero(np.diff(size, prepend=-1, append=-2)) if len(size) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


class CapacityTree:
    """Segment tree over remaining capacities: which ones have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity that takes ``length``."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Each returned run ``(length, first rank, pieces, per sequence, first
    sequence, offset)`` places consecutive ranks of one length: so many in
    each of consecutive sequences, side by side from the offset on.
    """
    tree, runs, sequences = CapacityTree(capacity), [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            open_runs.setdefault(room, []).append((first, number))
            tree.add(room, 1)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            else:
                first, number = open_runs[room].pop()
                tree.add(room, -1)
            each = room // length
            full = min(number, left // each)
            if full:
                runs.append((length, rank, full * each, each, first, capacity - room))
                leave(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number:
                if left:
                    some = min(left, each)
                    runs.append((length, rank, some, each, first + full, capacity - room))
                    leave(room - some * length, first + full, 1)
                    rank, left, full = rank + some, left - some, full + 1
                leave(room, first + full, number - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``; all its
    columns are kept.  Sequences are filled from 0 without gaps.  An empty
    table gives an empty result.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            within = np.empty(len(lengths), np.int64)
            within[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
            within += seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(lengths), pa.int32()), pa.array(within)],
                names=[*batch.schema.names, "_part", "_within"])

    names = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Stored once: the ranks must not change when a lost task runs again.
    numbered = cut_lineage(pieces.mapInArrow(number, f"{fields}, _part int, _within long"))
    by_part = numbered.groupBy("length", "_part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = by_part.select("length", "_part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("n")).alias("_before"))
    runs = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 6)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    longest = max(counts.values(), default=0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sorted key for (length, rank); Python integers would be exact
        # beyond 2**63, which 4096 lengths reach at 2e15 pieces of one length.
        keys = runs[:, 0] * longest + runs[:, 1]
        for batch in batches:
            get = lambda name: batch.column(batch.schema.get_field_index(name)).to_numpy()
            length, rank = get("length"), get("_rank")
            _, first, _, each, sequence, offset = runs[np.searchsorted(keys, length * longest + rank, side="right") - 1].T
            inside = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in names),
                 pa.array(sequence + inside // each), pa.array(offset + inside % each * length)],
                names=[*names, "sequence_id", "offset"])

    return (numbered.join(before, ["length", "_part"])
            .select(*names, (F.col("_before") + F.col("_within")).alias("_rank"))
            .mapInArrow(place, f"{fields}, {PLACES}"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with a checksum of their ids and their places."""
    pieces = cut_into_pieces(docs, tokenizer_path, capacity=capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
