"""Repeated strings and passages against brute force on small corpora."""

import hashlib
import random
import re
from collections import Counter

from lanestat.llm.substring_dedup import passage_digest, remove_repeated_passages
from lanestat.llm.suffix_dedup import remove_earlier_repeats, repeat_digest


def corpus(seed):
    """Made-up texts: shared passages, copies, periodic and odd ones."""
    rnd = random.Random(seed)
    words = lambda n: " ".join(rnd.choice(["ä", "on", "the", "re", "of", "Ωx", "ting", "ha"]) + rnd.choice("abcdefghij") for _ in range(n))
    shared = [words(60), words(36), words(35), words(80)]
    texts = [None, "", " ", "x" * 99, "x" * 100, "x" * 350, "ab " * 120, words(3000)]
    for _ in range(40):
        texts.append(words(rnd.randrange(0, 90)) + rnd.choice([" ", "\n", "\t  "]) + rnd.choice(shared)[rnd.randrange(0, 40):] + " " + words(rnd.randrange(0, 60)))
    texts += [texts[10], texts[10], texts[12], texts[7][:900]]
    return texts


def earlier_bytes(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        out.append((len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def repeated_words(texts, length=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if windows[tuple(w[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out.append((len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_bytes_equal_brute_force(documents):
    texts = corpus(1)
    found = {r[0]: tuple(r)[1:] for r in repeat_digest(remove_earlier_repeats(documents(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == earlier_bytes(texts)


def test_words_equal_brute_force(documents):
    texts = corpus(2)
    cleaned = remove_repeated_passages(documents(texts), join_words=True)
    found = {r[0]: tuple(r)[1:] for r in passage_digest(cleaned).collect()}
    assert [found[i] for i in range(len(texts))] == repeated_words(texts)


def test_text_keeps_its_own_white_space(documents):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = remove_repeated_passages(documents([f"one\n two {passage} three\n", f"{passage}", "a  b\n\nc"])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "one\n two three\n", 1: "", 2: "a  b\n\nc"}


def test_empty_table(documents):
    nothing = documents(["x"]).where("false")
    assert remove_earlier_repeats(nothing).count() == 0
    assert remove_repeated_passages(nothing).count() == 0


def test_repeated_rows_keep_one_copy(documents):
    text = "".join(random.Random(3).choices("abcdefghij", k=160))
    rows = remove_earlier_repeats(documents([text, text, text], [5, 5, 5])).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, len(text)]
