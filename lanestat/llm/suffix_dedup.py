"""Remove byte strings that already occurred earlier in the corpus.

The work of a suffix array, by prefix doubling with discarding: positions are
ranked by a prefix, a position whose prefix is unique is dropped, and the rest
is ranked again by longer prefixes until the threshold is reached.  Only
equality matters here, so a rank is a 64-bit fingerprint rather than a place
in the sorted order, and Spark sorts the fingerprints of each round.

1. *24 bytes.*  Every window of ``length`` bytes picks the least of its
   24-byte strings as its anchor.  Equal windows pick equal anchors, so a
   window whose anchor occurs once is unique.  About one position in forty is
   an anchor.
2. *The stretch of windows that share an anchor*, ranked as one string.  If
   the stretch stands earlier, all its windows do.  If all occurrences of the
   anchor have the same stretch, the first of them is new text.
3. *The full length*, for the windows that are still open: those at the edges
   of a repeat.

Results are exact but for fingerprint collisions (about n / 2**64 for a
window among n).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm import blocks as B
from lanestat.llm.rolling import BYTE_VALUES, Sums, covered, mix

ANCHOR_BYTES = 24
SLICE = 1 << 22
_PLACE = np.uint64((1 << 23) - 1)

RESULT = "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, length: long>>"


def _first_anchor(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the place of the leftmost least one."""
    least, span = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if width > span:
        rest = width - span
        least = np.minimum(least[:-rest], least[rest:])
    return (least & _PLACE).astype(np.int64)


class _Stretches:
    """Runs of windows of one document that share an anchor."""

    def __init__(self, block: B.Block, length: int):
        parts = []
        width = length - ANCHOR_BYTES + 1
        # Several short documents are handled at once, a long one in slices.
        for low, high in self._slices(block, length):
            sums = Sums(BYTE_VALUES[block.data[low:high]])
            if sums.n < length:
                continue
            grams = sums.windows(ANCHOR_BYTES)
            anchor = _first_anchor(grams, width)
            doc = np.repeat(np.arange(len(block.sizes)), block.sizes)[low:high] if len(block.sizes) > 1 \
                else np.zeros(high - low, np.int64)
            whole = doc[:len(anchor)] == doc[length - 1:]
            change = np.ones(len(anchor) + 1, bool)
            change[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (doc[1:len(anchor)] != doc[:len(anchor) - 1])
            edges = np.flatnonzero(change)
            starts, ends = edges[:-1][whole[edges[:-1]]], edges[1:][whole[edges[:-1]]]
            parts.append((starts + low, ends + low, mix(grams[anchor[starts]]),
                          sums.spans(starts, ends + length - 1), doc[starts]))
        join = lambda k, kind: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, kind)
        self.starts, self.ends, self.doc = join(0, np.int64), join(1, np.int64), join(4, np.int64)
        self.names = np.concatenate([join(2, np.uint64), join(3, np.uint64)])

    @staticmethod
    def _slices(block: B.Block, length: int) -> Iterator[tuple[int, int]]:
        n, low = len(block.data), 0
        while low < n:
            yield low, min(n, low + SLICE + length - 1)
            low += SLICE

    def mask(self, chosen: np.ndarray, n: int) -> np.ndarray:
        """The windows of the chosen stretches, by their start."""
        steps = np.bincount(self.starts[chosen], minlength=n + 1) - np.bincount(self.ends[chosen], minlength=n + 1)
        return np.cumsum(steps[:n]) > 0


def remove_earlier_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = 100) -> DataFrame:
    """Cut every byte that a ``length``-byte string covers which also starts
    earlier: in a document with a smaller id, or before in the same one.

    Texts are their UTF-8 bytes; a null text is empty; matches never cross
    documents; strings are judged on the input, not on what is left.  Of rows
    with the same id and text one counts as the earlier.  Returns one row for
    each input row: ``doc_id, n_bytes, kept`` (the remaining bytes) and
    ``spans`` (the removed runs).  An empty table gives an empty result.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES}")
    blocks = B.pack_documents(docs, id_col, text_col)
    buckets = B.bucket_count(blocks)

    def anchors(number, block, _found, _state):
        runs = _Stretches(block, length)
        keys = B.Keys(runs.names)
        yield keys.rows(number, block.doc_ids[np.tile(runs.doc, 2)[keys.first]], buckets)

    def edges(number, block, found, _state):
        runs, n = _Stretches(block, length), len(block.data)
        totals, earlier = B.Keys(runs.names).answers(found)
        anchor_total, stretch_total = np.split(totals, 2)
        gone = np.split(earlier, 2)[1]
        gone, is_open = runs.mask(gone, n), runs.mask(~gone & (anchor_total != stretch_total), n)
        yield B.state_row(number, B.pack_bits(gone, is_open), buckets)
        starts = np.flatnonzero(is_open)
        keys = B.Keys(_windows(block, starts, length))
        owner = np.searchsorted(block.ends, starts[keys.first], side="right")
        yield keys.rows(number, block.doc_ids[owner], buckets)

    def cut(number, block, found, state):
        n = len(block.data)
        gone, is_open = (mask.copy() for mask in B.unpack_bits(state, n, n))
        starts = np.flatnonzero(is_open)
        gone[starts] = B.Keys(_windows(block, starts, length)).answers(found)[1]
        removed = covered(np.flatnonzero(gone), length, n)
        yield _rows(block, removed)

    first = B.each_block(blocks, anchors, B.KEY_SCHEMA)
    second = B.each_block(B.census(blocks, first), edges, B.KEY_SCHEMA)
    return B.each_block(B.census(blocks, second), cut, RESULT)


def _windows(block: B.Block, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the windows at ``starts``, slice by slice."""
    out = np.zeros(len(starts), np.uint64)
    for low, high in _Stretches._slices(block, length):
        a, b = np.searchsorted(starts, [low, low + SLICE])
        if a < b:
            at = starts[a:b] - low
            out[a:b] = Sums(BYTE_VALUES[block.data[low:high]]).spans(at, at + length)
    return out


def _rows(block: B.Block, removed: np.ndarray) -> pa.RecordBatch:
    kept, spans = [], []
    for start, end in zip(block.starts, block.ends):
        gone = removed[start:end]
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges.reshape(-1, 2)])
            kept.append(block.data[start:end][~gone].tobytes())
        else:
            spans.append([])
            kept.append(block.raw[start:end])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(block.doc_ids), "n_bytes": pa.array(block.sizes),
        "kept": pa.array(kept, pa.binary()), "spans": pa.array(spans, kind)})


def repeat_digest(cleaned: DataFrame) -> DataFrame:
    """Per document the size of what was removed and a digest of what stayed."""
    return cleaned.select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
