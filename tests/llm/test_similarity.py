"""Near-duplicate groups and leaked test items against brute force."""

import random
from collections import Counter
from itertools import combinations

from lanestat.llm.components import connected_components, deal_tiles
from lanestat.llm.decontaminate import best_end, find_leaks
from lanestat.llm.ngram_join import classify, group_likely, join_similar, prefix_levels


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, similarity=0.8):
    sets = [shingles(t) for t in texts]
    near = [[i != j and bool(a) and bool(b) and len(a & b) >= similarity * len(a | b)
             for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in range(len(texts)) if near[i][j])]) for i in range(len(texts))]
    return [(sum(row), g) for row, g in zip(near, group)]


def test_groups_equal_brute_force(documents):
    rnd = random.Random(5)
    sentence = lambda n: [rnd.choice("abcdefgh") + rnd.choice("xyzuvw") + rnd.choice("12345") for _ in range(n)]
    texts = [None, "", "one", "one", "two words", "  two\nwords ", "a b c d e"]
    for _ in range(12):
        base = sentence(rnd.randrange(30, 200))
        for _ in range(rnd.randrange(1, 8)):
            copy = list(base)
            for _ in range(rnd.randrange(0, 4)):
                copy[rnd.randrange(len(copy))] = "new" + str(rnd.random())
            texts.append(" ".join(copy))
    base = sentence(300)
    for i in range(330):  # one group that needs more than one tile
        copy = list(base)
        copy[i % 300] = f"edit{i}"
        texts.append(" ".join(copy))
    found = {r.doc_id: (r.n_links, r.group_id) for r in join_similar(documents(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_near_copies_are_found_among_texts_of_shared_passages(documents):
    rnd = random.Random(8)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    passages, texts = [(words(12), words(12)) for _ in range(40)], []
    for _ in range(600):  # any two share about half their passages
        text = [word for choice in passages for word in rnd.choice(choice)]
        texts += [" ".join(text), " ".join(text[:-40] + words(40))]
    found = {r.doc_id: (r.n_links, r.group_id) for r in join_similar(documents(texts)).collect()}
    assert found == {i: (1, i - i % 2) for i in range(len(texts))}


def test_prefixes_are_shortened_until_the_recall_is_reached():
    assert prefix_levels(0.8, 0.9995) == [8, 6, 4]
    assert prefix_levels(0.8, 0.95) == [8, 7] and prefix_levels(0.8, 0.9) == [8]
    for similarity, recall in ((0.8, 0.9995), (0.7, 0.99), (0.5, 0.9)):
        assert 1 - (1 - similarity ** prefix_levels(similarity, recall)[-1]) ** 16 >= recall


def test_texts_without_a_partner_stand_in_no_group(documents):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:-2]), " ".join(reversed(words)), "w1 w2 w3"]
    classes = classify(documents(texts), "doc_id", "text").cache()
    names = {r["class"]: r.doc_id for r in classes.collect()}
    found = group_likely(classes, 0.8, 0.9995).collect()
    assert {names[r.id] for r in found} == {0, 1} and len({r.component for r in found}) == 1


def test_edit_distance_equals_dynamic_programming():
    rnd = random.Random(1)
    for _ in range(300):
        pattern = [rnd.randrange(4) for _ in range(rnd.randrange(1, 80))]
        text = [rnd.randrange(4) for _ in range(rnd.randrange(0, 90))]
        row, best = list(range(len(pattern) + 1)), (len(pattern), 0)
        for at, word in enumerate(text):
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (p != word), row[i + 1] + 1, new[i] + 1))
            row = new
            best = min(best, (row[-1], at + 1), key=lambda b: b[0])
        assert best_end(pattern, text) == best


def test_leaks_with_edits_are_found(spark, documents):
    rnd = random.Random(2)
    words = lambda n: [rnd.choice("bcdfg") + rnd.choice("aeiou") + rnd.choice("lmnprst") for _ in range(n)]
    items = [words(20), words(45), words(80), words(7)]
    edited = list(items[1])
    edited[3], edited[20] = "changed", "Changed"
    del edited[30]
    texts = [" ".join(words(50)), " ".join(words(30) + items[0] + words(5)), ", ".join(words(9) + edited).upper(),
             " ".join(items[2][:40]), " ".join(items[3]), None, "", " ".join(items[2])]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = sorted(tuple(r) for r in find_leaks(documents(texts), table).collect())
    assert found == [(1, 0, 0, 30, 49), (2, 1, 3, 9, 52), (4, 3, 0, 0, 6), (7, 2, 0, 0, 79)]
    assert find_leaks(documents(texts), table.where("false")).count() == 0


def test_short_items_are_found_unchanged(spark, documents):
    items = spark.createDataFrame([(1, "Hidden answer: 42"), (2, "word"), (3, ""), (4, None)], "item_id long, text string")
    texts = ["the hidden ANSWER, 42 again", "hidden answers 42", "a word", None, "hidden answer 4 2"]
    found = sorted(tuple(r) for r in find_leaks(documents(texts), items).collect())
    assert found == [(0, 1, 0, 1, 3), (2, 2, 0, 1, 1)]
    assert find_leaks(documents(texts), items, min_words=3).count() == 1


def test_groups_of_known_size_are_dealt_without_a_shuffle(spark):
    sizes = {1: 3, 2: 30, 3: 8}
    members = spark.createDataFrame([(g, 100 * g + k, n) for g, n in sizes.items() for k in range(n)],
                                    "grp long, member long, size long")
    dealt = deal_tiles(members, "grp", "member", tile=8, bucket_rows=100, size="size")
    assert "Exchange" not in dealt._jdf.queryExecution().executedPlan().toString()
    tasks = {}
    for row in dealt.collect():
        tasks.setdefault(row.task, []).append(row)
    met = Counter(frozenset((x.member, y.member)) for rows in tasks.values() for x, y in combinations(rows, 2)
                  if x.grp == y.grp and ((x.side_a and y.side_b) or (y.side_a and x.side_b)))
    assert met == {frozenset((100 * g + x, 100 * g + y)): 1 for g, n in sizes.items() for x, y in combinations(range(n), 2)}
    counted = deal_tiles(members.drop("size"), "grp", "member", tile=8, bucket_rows=100)
    assert sorted(counted.select(dealt.columns).collect()) == sorted(dealt.collect())


def test_components_of_chains_and_stars(spark):
    chain, star = list(range(40, 10, -1)), [(7, k) for k in range(100, 130)]
    random.Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *star, (5, 5), (2, 1), (1, 2), (2, 1), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5))
    expected = {**dict.fromkeys(chain, 11), **dict.fromkeys([7, *range(100, 130)], 7), 1: 1, 2: 1}
    assert sorted(map(tuple, found.select("id", "component").collect())) == sorted(expected.items())
