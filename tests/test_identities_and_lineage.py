"""Players behind ids, the way of matches to the warehouse, and late loads.  All ids are made up."""

import datetime as dt
import json
import random

from docs_factory import file_row, files_frame, match, participant

from lanestat.operators import discovery as X
from lanestat.operators import identities as I
from lanestat.sources.documents import parse_match_files
from lanestat.sources.tables import TABLE_SCHEMAS

T = dt.datetime(2026, 7, 20, 6, tzinfo=dt.timezone.utc)


def groups(spark, pairs):
    rows = I.player_identity_groups(spark.createDataFrame(pairs, "summoner_id string, puuid string").repartition(3)).collect()
    assert len(rows) == len({(r.kind, r.id) for r in rows})
    return {(r.kind, r.id): (r.player, r.ids) for r in rows}


def brute_force(pairs):
    known = {}
    for s, p in pairs:
        ids = {("summoner_id", s), ("puuid", p)} - {("summoner_id", None), ("puuid", None)}
        joined = set().union(ids, *(known.get(i, ()) for i in ids))
        for i in joined:
            known[i] = joined
    least = lambda ids: min(ids, key=lambda i: (i[0] != "puuid", i[1].encode()))[1]
    return {i: (least(ids), len(ids)) for i, ids in known.items()}


def test_groups_equal_brute_force(spark):
    rnd = random.Random(2)
    pairs = [(f"x{rnd.randrange(300)}", f"x{rnd.randrange(300)}") for _ in range(220)]
    pairs += [(f"c{i}", f"c{i + d}") for i in range(70) for d in (0, 1)]  # a long chain
    pairs += [("hub", f"h{i}") for i in range(150)]  # one id beside many
    pairs += [("alone", None), (None, "alone"), (None, None), ("é", "Z"), ("é", "a")]
    assert groups(spark, pairs + pairs[:50]) == brute_force(pairs)
    assert groups(spark, []) == {}


def test_pairs_of_every_source(spark):
    ladder = spark.createDataFrame([("s1", "p1"), ("", "p2"), ("s3", None)], "summoner_id string, puuid string")
    state = spark.createDataFrame([("a/puuids.json", T, '{"s4": "p4"}'), ("a/puuids.json", T + dt.timedelta(1), '{"s4": "p5"}'),
                                   ("a/processed_matches.json", T, '{"s9": "p9"}')], TABLE_SCHEMAS["state_files"])
    lookups = spark.createDataFrame([("s6", "p6", 200), ("s7", None, 404)], "summoner_id string, puuid string, status int")
    docs = parse_match_files(files_frame(spark, [file_row(match(participants=[participant(puuid="p8", summonerId="s8")])), file_row("{")]))
    assert {tuple(r) for r in I.identity_pairs(ladder, state, lookups, docs).collect()} == {
        ("s1", "p1"), (None, "p2"), ("s3", None), ("s4", "p4"), ("s4", "p5"), ("s6", "p6"), ("s8", "p8")}


def test_lineage_names_the_step_at_which_a_match_was_lost(spark):
    names = ["fetched", "landed", "valid", "counted", "loaded", None]
    files = [file_row("{", file_name="valid.json"), file_row(match("landed"), "debug"), file_row("{", file_name="counted.json"),
             file_row(match("counted", duration=10)), file_row(match("loaded")), file_row(match("None")), file_row("", "2026-04-13", file_name="None.json")]  # a stray folder and an empty copy don't count
    history = spark.createDataFrame([("p", f"{n}", 420, T, T) for n in names] * 2 + [("p", "other", 440, T, T)], TABLE_SCHEMAS["match_history"])
    requests = spark.createDataFrame([(i, T.date(), "match", f"{n}", 200 if n != "fetched" else 404, 1, T) for i, n in enumerate(names)]
                                     + [(9, T.date(), "match_ids", "player", 200, 1, T)], TABLE_SCHEMAS["api_requests"])
    loads = spark.createDataFrame([("None", "{}", T), ("only", "{}", T), (None, "{}", T)], TABLE_SCHEMAS["raw_matches"])
    got = {r.match_id: r for r in X.match_lineage(history, requests, parse_match_files(files_frame(spark, files)), loads).collect()}
    assert {m: r.lost_at for m, r in got.items()} == {f"{n}": n for n in names} | {"only": "fetched"}
    assert tuple(got["None"])[1:7] == (True,) * 6 and tuple(got["only"])[1:7] == (False,) * 5 + (True,)
