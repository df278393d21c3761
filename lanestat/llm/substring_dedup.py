"""Remove passages of words that occur more than once in the corpus.

A difference cover modulo 21 is a set of five residues such that any two
places, shifted by the same amount below 21, both fall on it.  So two equal
passages of 35 words share a 15-word window that starts on the cover in both,
wherever they stand.  The first pass fingerprints 15-word windows on the cover
only, about a quarter of all.  The second one extends the shared ones: it
compares the full passages around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm import blocks as B
from lanestat.llm.rolling import Sums, covered, word_spans, word_values

PERIOD = 21
COVER = (3, 6, 7, 12, 14)

RESULT = "doc_id long, n_words long, n_removed long, text string"


class _Words:
    """The words of a block; a window may not cross documents."""

    def __init__(self, block: B.Block):
        # A separator between documents keeps their outer words apart.
        shift = np.arange(len(block.sizes))
        data = np.full(len(block.data) + len(block.sizes), 0x20, np.uint8)
        place = np.ones(len(data), bool)
        place[block.ends + shift] = False
        data[place] = block.data
        self.starts, self.ends = word_spans(data)
        self.doc = np.searchsorted(block.ends + shift, self.starts, side="right")
        self.first = np.searchsorted(self.doc, np.arange(len(block.sizes) + 1))
        self.n = len(self.starts)
        self.sums = Sums(word_values(data, self.starts, self.ends))
        self.starts, self.ends = self.starts - self.doc, self.ends - self.doc

    def whole(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The starts whose window ends in the same document."""
        starts = starts[starts + length <= self.n]
        return starts[self.doc[starts] == self.doc[starts + length - 1]]

    def anchors(self, length: int) -> np.ndarray:
        in_doc = np.arange(self.n) - self.first[self.doc]
        return self.whole(np.flatnonzero(np.isin(in_doc % PERIOD, COVER)), length)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 35, join_words: bool = False) -> DataFrame:
    """Cut every word that a window of ``length`` words covers whose words
    also stand anywhere else, in the same document or another.

    Words are runs of characters other than ASCII white space and are compared
    unchanged; a null text has none; windows are judged on the input.  Returns
    one row for each input row: ``doc_id, n_words, n_removed`` and ``text``.
    With ``join_words`` the text is the kept words joined by one space;
    otherwise the text keeps its own white space, and only the removed words
    and the space after them go.  An empty table gives an empty result.
    """
    short = length - PERIOD + 1
    if short < 8:
        raise ValueError(f"length must be at least {PERIOD + 7} words")
    blocks = B.pack_documents(docs, id_col, text_col)
    buckets = B.bucket_count(blocks)

    def anchors(number, block, _found, _state):
        words = _Words(block)
        at = words.anchors(short)
        keys = B.Keys(words.sums.spans(at, at + short))
        yield keys.rows(number, np.zeros(len(keys.values), np.int64), buckets)

    def extend(number, block, found, _state):
        words = _Words(block)
        at = words.anchors(short)
        shared = at[B.Keys(words.sums.spans(at, at + short)).answers(found)[0] > 1]
        # Passages that hold a shared anchor start up to PERIOD - 1 words before it.
        near = covered(shared, PERIOD, words.n + PERIOD)[PERIOD - 1:][:words.n]
        starts = words.whole(np.flatnonzero(near), length)
        mask = np.zeros(words.n, bool)
        mask[starts] = True
        yield B.state_row(number, B.pack_bits(mask), buckets)
        keys = B.Keys(words.sums.spans(starts, starts + length))
        yield keys.rows(number, np.zeros(len(keys.values), np.int64), buckets)

    def cut(_number, block, found, state):
        words = _Words(block)
        starts = np.flatnonzero(B.unpack_bits(state, words.n)[0])
        totals = B.Keys(words.sums.spans(starts, starts + length)).answers(found)[0]
        removed = covered(starts[totals > 1], length, words.n)
        texts, gone = [], []
        for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
            drop, text = removed[low:high], block.raw[block.starts[i]:block.ends[i]]
            gone.append(int(drop.sum()))
            if join_words:
                kept = text.split()  # the same ASCII white space
                text = b" ".join(w for w, d in zip(kept, drop) if not d) if gone[-1] else b" ".join(kept)
            elif gone[-1]:
                text = _without(text, words.starts[low:high] - block.starts[i], drop)
            texts.append(text.decode("utf-8"))
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(block.doc_ids), "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(gone, pa.int64()), "text": pa.array(texts, pa.string())})

    first = B.each_block(blocks, anchors, B.KEY_SCHEMA)
    second = B.each_block(B.census(blocks, first), extend, B.KEY_SCHEMA)
    return B.each_block(B.census(blocks, second), cut, RESULT)


def _without(text: bytes, starts: np.ndarray, drop: np.ndarray) -> bytes:
    """The text without the dropped words and the white space after them."""
    bounds = np.append(starts, len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], drop, [False]]).astype(np.int8))).reshape(-1, 2)
    out, at = [], 0
    for first, last in edges:
        out.append(text[at:bounds[first]])
        at = int(bounds[last])
    return b"".join([*out, text[at:]])


def passage_digest(cleaned: DataFrame) -> DataFrame:
    """Per document the number of words removed and a digest of the kept ones."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
