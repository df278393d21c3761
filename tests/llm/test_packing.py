import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from lanestat.llm.packing import WordEncoder, pack_documents, plan_sequences


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    """One piece at a time, the slow way."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fit = min((room for room in rooms if room >= length), default=None)
        if fit is None:
            rooms.append(capacity - length)
        else:
            rooms[rooms.index(fit)] -= length
    return len(rooms)


def test_plan_equals_piecewise_best_fit():
    for seed in range(60):
        rnd = random.Random(seed)
        capacity = rnd.choice([10, 64, 100])
        lengths = [rnd.randint(1, rnd.choice([capacity, 12 if capacity > 12 else 5])) for _ in range(rnd.randrange(0, 150))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        used, ranks = defaultdict(list), defaultdict(list)
        for length, first, pieces, each, sequence, offset in plan_sequences(counts, capacity):
            ranks[length] += range(first, first + pieces)
            for i in range(pieces):
                start = offset + i % each * length
                used[sequence + i // each].append((start, start + length))
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for spans in used.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= capacity
            assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert len(used) == best_fit(lengths, capacity)


def test_pieces_hold_the_tokenizers_ids(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = ["Hello  World's 12ab\n\tΣΑΣ é x", None, "", "   ", "same text", "same text",
             "word don't, " * 3000, "no" * 5000, "日本語 text <|endoftext|> tail",
             "İstanbul ǅ ß ﬁ x\x01y \x01 z", "a<|startoftext|>b <|startoftext|> c"]
    rows = pack_documents(documents(texts), tokenizer_path()).collect()
    by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc[row.doc_id].append(row)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        cuts = [ids[k:k + 4096] for k in range(0, len(ids), 4096)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]] == [
            (k, 4096 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)]
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.offset + row.length))
    for spans in places.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= 4096


def test_empty_table(documents):
    assert pack_documents(documents(["x"]).where("false"), tokenizer_path()).count() == 0


def test_every_letter_before_a_stop_or_comma():
    from tokenizers import Tokenizer
    slow, fast = Tokenizer.from_file(tokenizer_path()), WordEncoder(tokenizer_path())
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    for at in range(0, len(letters), 10_000):
        texts = [f"a{c}. {c},b" for c in letters[at:at + 10_000]]
        ids, ends = fast.encode(pa.array(texts))
        want = [e.ids for e in slow.encode_batch_fast(texts, add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == want
