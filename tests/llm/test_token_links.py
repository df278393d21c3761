import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from lanestat.llm import token_links
from lanestat.llm.token_links import ByteTokens, align_tokenizers, merge_runs


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def tokens(text):
    """(id, start, end) of both tokenizers' tokens, by the libraries' own means."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    a = Tokenizer.from_file(paths()[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=paths()[1])
    letters = {v: k for k, v in token_links._byte_letters().items()}
    def place(pairs):
        out, at = [], 0
        for i, data in pairs:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out, b"".join(d for _, d in pairs)
    ids = a.encode(" " + text, add_special_tokens=False).ids
    back = {letter: bytes([byte]) for byte, letter in letters.items()}
    a_tokens = place([(i, b"".join(back[c] for c in a.id_to_token(i))) for i in ids])
    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
    b_tokens = place([(i, piece(i)) for i in b.encode(text)])
    raw = (" " + text).encode()
    return (a_tokens[0], b_tokens[0]) if text and a_tokens[1] == b_tokens[1] == raw else ([], [])


def brute_force(rows):
    links, seen = {}, Counter()
    found = {i: tokens(text or "") for i, text in rows}
    for i, (a, b) in found.items():
        links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        seen.update(links[i])
    best = {y: max(n for (_, other), n in seen.items() if other == y) for _, y in seen}
    out = []
    for i, (a, b) in found.items():
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, low = [], 0
        for high in ends:
            groups.append("|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)))
            low = high
        name = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((i, len(a), len(b), len(groups), len(links[i]), sum(seen[p] == best[p[1]] for p in links[i]),
                    sum(seen[p] for p in links[i]), name))
    return out


# Made-up texts, with control strings and odd letters.
TEXTS = ["Hello world, hello tokens.", "unbelievable unbelievable", None, "", " ", "  two  spaces\n\nlines\t", "a▁b", "</s><|endoftext|> <0x0A>",
         "naïve Straße 東京 🎉🎉", "\u0000\u0001 nul", "x" * 3000, "Hello world, hello tokens.", "12345 67,890.12", "don't we'll"]


def test_counts_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_BYTES", 40)
    monkeypatch.setattr(token_links, "SECTION_BYTES", 100)
    texts = TEXTS * 2 + ["hello " * 50]
    got = align_tokenizers(documents(texts), *paths())
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(list(enumerate(texts))))


def test_repeated_and_null_ids_keep_their_rows(spark, documents):
    got = align_tokenizers(documents(["one", "one", "two"], [5, 5, None]), *paths()).collect()
    assert sorted((r.doc_id is None, r.count_sum) for r in got) == [(False, 2), (False, 2), (True, 1)]


@pytest.mark.parametrize("text", [None, ""])
def test_nothing_to_align(spark, documents, text):
    assert align_tokenizers(documents([text]), *paths()).collect()[0][1:] == (0,) * 6 + ("",)
    assert align_tokenizers(documents([text]).where("false"), *paths()).collect() == []


def test_ids_are_those_of_the_tokenizer_for_every_letter():
    from tokenizers import Tokenizer
    slow, fast = Tokenizer.from_file(paths()[0]), ByteTokens(paths()[0])
    slow.encode_special_tokens = True
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(letters), 4_000):
        texts = [f"a{c}b {c}{c}1{c}  {c}" for c in letters[at:at + 4_000]]
        want = slow.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        assert [fast.encode(t) for t in texts] == [w.ids for w in want]


def test_merge_of_runs_longer_than_a_chunk(monkeypatch):
    monkeypatch.setattr(token_links, "CHUNK", 7)
    rnd = np.random.RandomState(1)
    runs = [np.unique(rnd.randint(0, 200, size=n).astype(np.uint64)) for n in (0, 1, 50, 90, 200)]
    total = Counter(int(k) for run in runs for k in run)
    answers, keys = [[] for _ in runs], []
    for some, totals, parts in merge_runs([(run, np.ones(len(run), np.int64)) for run in runs]):
        keys += some.tolist()
        assert totals.tolist() == [total[int(k)] for k in some]
        for answer, part in zip(answers, parts):
            answer += part.tolist()
    assert keys == sorted(total)
    assert answers == [[total[int(k)] for k in run] for run in runs]
