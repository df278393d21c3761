import datetime as dt

from lanestat.operators import discovery as X

AS_OF = dt.datetime(2026, 7, 27, 6, tzinfo=dt.timezone.utc)


def state(spark, rows):
    return spark.createDataFrame(rows, "path string, written_at timestamp, body string")


def test_ledger_reads_list_and_legacy_forms(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("cache/shard-00000/processed_matches.json", t, '{"EUW1_1": true, "EUW1_2": false}'),
            ("cache/shard-00001/processed_matches.json", t, '["EUW1_3"]'),
            ("cache/shard-00001/processed_matches.json", t - dt.timedelta(days=7), '["EUW1_9"]')]
    got = sorted(r.match_id for r in X.load_ledger(state(spark, rows)).collect())
    assert got == ["EUW1_1", "EUW1_2", "EUW1_3"]


def test_ledger_respects_as_of(spark):
    early = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows = [("a/processed_matches.json", early, '["EUW1_1"]'),
            ("a/processed_matches.json", late, '["EUW1_1", "EUW1_2"]')]
    got = sorted(r.match_id for r in X.load_ledger(state(spark, rows), AS_OF).collect())
    assert got == ["EUW1_1"]


def test_identity_precedence(spark):
    # Made-up ids: s1 inline, s2 cached, s3 looked up, s4 unresolved.
    roster = spark.createDataFrame(
        [(1, "s1", "p1"), (2, "s2", None), (3, "s3", None), (4, "s4", None), (5, None, None)],
        "entry_seq long, summoner_id string, puuid string")
    cache = spark.createDataFrame([("s2", "p2"), ("s1", "stale")], "summoner_id string, puuid string")
    lookups = spark.createDataFrame([("s3", "p3"), ("s2", "other")],
                                    "summoner_id string, lookup_puuid string")
    got = {r.key: (r.puuid, r.source)
           for r in X.resolve_identities(roster, cache, lookups).collect()}
    assert got == {"s1": ("p1", "inline"), "s2": ("p2", "cache"), "s3": ("p3", "lookup")}
    misses = sorted(r.summoner_id for r in X.identity_misses(roster, cache).collect())
    assert misses == ["s3", "s4"]
    updated = X.update_identity_cache(cache, X.identity_misses(roster, cache), lookups)
    twice = X.update_identity_cache(updated, X.identity_misses(roster, updated), lookups)
    assert sorted(updated.collect()) == sorted(twice.collect())
    assert ("s3", "p3") in [tuple(r) for r in updated.collect()]


def test_recent_ranks_before_ledger(spark):
    t = dt.datetime(2026, 7, 26, tzinfo=dt.timezone.utc)
    rows = [("p1", f"EUW1_{i}", 420, t - dt.timedelta(hours=i), t) for i in range(8)]
    rows.append(rows[0])
    history = spark.createDataFrame(rows, "puuid string, match_id string, queue_id int, "
                                          "game_start timestamp, listed_at timestamp")
    idents = spark.createDataFrame([("k", "p1", "inline")], "key string, puuid string, source string")
    recent = X.recent_matches_per_player(X.history_window(history, AS_OF), idents)
    assert sorted(r.match_id for r in recent.collect()) == [f"EUW1_{i}" for i in range(5)]
    ledger = spark.createDataFrame([("EUW1_0",)], "match_id string")
    new = X.new_match_ids(X.distinct_match_ids(recent), ledger)
    assert sorted(r.match_id for r in new.collect()) == [f"EUW1_{i}" for i in range(1, 5)]


def test_update_ledger_is_idempotent(spark):
    ledger = spark.createDataFrame([("a",)], "match_id string")
    landing = spark.createDataFrame([("b", 200, True, "x"), ("c", 503, False, None)],
                                    "match_id string, status int, landed boolean, path string")
    once = X.update_ledger(ledger, landing)
    twice = X.update_ledger(once, landing)
    assert sorted(r.match_id for r in once.collect()) == ["a", "b"]
    assert sorted(once.collect()) == sorted(twice.collect())
