"""Stages of the corpus pipeline on made-up documents with odd ids."""

import random

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(rnd.choice("bdfgklmn") + rnd.choice("aeiou") + str(rnd.randrange(100)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS).repartition(3)


def sources(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(r.source for r in df.collect())


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = words(1), words(2), words(3)
    rows = [(1, a, "a"), (2, a + " more", "a"), (5, b, "b"), (5, c, "c"), (None, words(4), "d"), (None, words(5), "e"), (7, a, "a")]
    assert sources(P.drop_near_duplicates(spark, table(spark, rows), "")) == ["a", "b", "c", "d", "e"]


def test_passages_are_cut_in_the_row_that_holds_them(spark):
    passage = words(9, 50)
    rows = [(1, words(1) + " " + passage, "a"), (1, words(2), "b"), (None, passage + " " + words(3), "c"), (3, passage, "gone"), (4, None, "null")]
    found = {r.source: r for r in P.cut_repeated_passages(spark, table(spark, rows), "").collect()}
    assert {s: (r.text or "").split() for s, r in found.items()} == {
        "a": words(1).split(), "b": words(2).split(), "c": words(3).split(), "null": []}
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_leaks_and_toxic_documents_go(spark, scratch):
    item = words(20, 20)
    spark.createDataFrame([(1, item), (2, "the")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{words(1)} {item} {words(2)}", "leak"), (1, words(3) + " the", "ok"), (None, words(4), "ok")]
    assert sources(P.drop_leaks(spark, table(spark, rows), scratch)) == ["ok", "ok"]
    rows = [(i, words(i) + (" zugwort quixle" if i % 3 == 0 else ""), "bad" if i % 3 == 0 else "ok") for i in range(400)]
    spark.createDataFrame([(i, int(s == "bad")) for i, _, s in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = sources(P.drop_toxic(spark, table(spark, rows + [(None, "quixle zugwort", "bad"), (None, None, "ok")]), scratch))
    assert set(kept) == {"ok"} and len(kept) == 267


def test_all_stages_on_empty_documents(spark, scratch):
    for name, schema in (("documents", COLUMNS), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert P.run(spark, scratch).count() == 0
