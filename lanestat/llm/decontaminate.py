"""Find test items that leaked into documents, small edits included.

An item of m words may differ from a passage by e word edits.  Cut into e + 1
pieces, it then shares at least one piece with the passage unchanged: e edits
can't touch e + 1 pieces.  Exact hits of pieces are cheap to find by
fingerprint.  Around each hit, Myers' bit-parallel algorithm computes the edit
distance of the whole item, one word of text per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm.rolling import BYTE_VALUES, Sums, word_spans, word_values

MAX_ERROR = 0.2
# Items of fewer words are found only as they are.
EDITED_WORDS = 8
# Words of test items that one pass over the documents looks for.
ITEM_WORDS = 1_000_000
_TEXTS_AT_ONCE = 2_000_000

RESULT = "doc_id long, item_id long, edits int, first_word long, last_word long"

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_CASELESS = BYTE_VALUES.copy()
_CASELESS[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


def fingerprints(text: bytes) -> np.ndarray:
    """One number per word; ASCII case and punctuation don't count."""
    data = np.frombuffer(text, np.uint8)
    return word_values(data, *word_spans(data, _SEPARATOR), values=_CASELESS)


def best_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance of the pattern to a passage of the text, and the
    place where the first such passage ends (exclusive)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for i, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << i
    plus, minus, score = full, 0, size
    best = (size, 0)
    for at, word in enumerate(text):
        equal = where.get(word, 0) | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(plus | diagonal), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(up | diagonal)) & full, up & diagonal & full
        if score < best[0]:
            best = (score, at + 1)
    return best


class Items:
    """Test items, their pieces by length, and the check around a hit."""

    def __init__(self, items: list[tuple[int, np.ndarray]], max_error: float):
        self.ids = [i for i, _ in items]
        self.words = [w.tolist() for _, w in items]
        self.budget = [int(len(w) * max_error) if len(w) >= EDITED_WORDS else 0 for w in self.words]
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for number, (_, words) in enumerate(items):
            sums = Sums(words)
            cuts = np.linspace(0, len(words), self.budget[number] + 2).astype(int)
            names = sums.spans(cuts[:-1], cuts[1:])
            for name, start, end in zip(names.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                pieces.setdefault(end - start, []).append((name, number, start))
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            self.pieces[length] = (np.array([f[0] for f in found], np.uint64), np.array([f[1:] for f in found], np.int64))

    def hits(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """Document, item and place where the item would begin; each once."""
        sums, rows = Sums(words), []
        for length, (names, owners) in self.pieces.items():
            starts = np.arange(max(0, len(words) - length + 1))
            seen = sums.spans(starts, starts + length)
            low = np.searchsorted(names, seen)
            some = np.flatnonzero((low < len(names)) & (names[np.minimum(low, len(names) - 1)] == seen))
            high, low = np.searchsorted(names, seen[some], side="right"), low[some]
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            place = np.repeat(starts[some], count)
            doc = np.searchsorted(ends, place, side="right")
            rows.append(np.column_stack([doc, owners[at, 0], place - owners[at, 1]]))
        return np.unique(np.concatenate(rows), axis=0).tolist() if rows else []

    def search(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Document, item, edits, first and last word of the best passage."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        checked: dict[tuple[int, int], int] = {}
        starts = np.concatenate([[0], ends])
        for doc, item, begin in self.hits(words, ends):
            pattern, budget = self.words[item], self.budget[item]
            low = max(int(starts[doc]), begin - budget)
            high = min(int(ends[doc]), begin + len(pattern) + budget)
            # Nearby hits of one passage: look only where no earlier look reached.
            if checked.get((doc, item), -1) >= high:
                continue
            text = words[low:high + budget if high + budget <= ends[doc] else int(ends[doc])].tolist()
            checked[doc, item] = low + len(text)
            edits, end = best_end(pattern, text)
            if edits <= budget and edits < best.get((doc, item), (budget + 1,))[0]:
                back, size = best_end(pattern[::-1], text[:end][::-1])
                first = low + end - (size if back == edits else len(pattern))
                best[doc, item] = (edits, first - int(starts[doc]), low + end - 1 - int(starts[doc]))
        return [(*key, *found) for key, found in best.items()]


def _item_blocks(items: DataFrame, id_col: str, text_col: str, least: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for item_id, text in items.select(id_col, text_col).toLocalIterator():
        words = fingerprints((text or "").encode())
        if item_id is not None and len(words) >= least:
            block.append((item_id, words))
            size += len(words)
        if size >= ITEM_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, max_error: float = MAX_ERROR,
               id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", min_words: int = 1) -> DataFrame:
    """Documents that hold a test item with at most ``max_error`` edits a word.

    One row for each document and item, with the passage of fewest edits:
    ``doc_id, item_id, edits, first_word, last_word``.  Words are letters and
    digits; case and punctuation don't count.  Items of fewer than eight words must
    stand there unchanged; those of fewer than ``min_words`` and those without an id
    are not looked for.  Rows that repeat are each reported.  A null text is empty and matches
    nothing.  More items than fit a task are taken in blocks, each in a pass
    over all documents.
    """
    def finder(block: list[tuple[int, np.ndarray]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(block, max_error)
            for ids, texts in _groups(batches):
                # Words are fingerprinted together; a separator keeps texts apart.
                parts = [fingerprints(t) for t in texts] if len(texts) == 1 else _split(texts)
                ends = np.cumsum([len(p) for p in parts])
                found = known.search(np.concatenate(parts), ends)
                if found:
                    doc, item, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[d] for d in doc], pa.int64()), pa.array([known.ids[i] for i in item], pa.int64()),
                         pa.array(rest[0], pa.int32()), pa.array(rest[1], pa.int64()), pa.array(rest[2], pa.int64())],
                        names=["doc_id", "item_id", "edits", "first_word", "last_word"])
        return run

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    found = None
    for block in _item_blocks(items, item_id, item_text, max(1, min_words)):
        part = source.mapInArrow(finder(block), RESULT)
        found = part if found is None else found.union(part)
    return found


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= _TEXTS_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _split(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_spans(data, _SEPARATOR)
    cuts = np.cumsum([len(t) + 1 for t in texts])[:-1]
    return np.split(word_values(data, starts, ends, values=_CASELESS), np.searchsorted(starts, cuts))
