"""Matchups, duos, tiers, role changes and runs compared with each other.

All players, matches and ladder entries here are made up for the tests.
"""

import datetime as dt

import pytest
from docs_factory import FILES_SCHEMA, file_row, files_frame, match, participant

from lanestat.operators import documents as D
from lanestat.operators import ladder_players as L
from lanestat.operators import pairings as C
from lanestat.operators import stats as S
from lanestat.plans import jobs
from lanestat.sources.documents import parse_match_files

START = 1_780_000_000_000
LADDER = ("entry_seq long, run_date date, request_tier string, summoner_id string, puuid string, "
          "summoner_name string, league_points long, tier string, fetched_at timestamp")


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def entry(seq, puuid=None, summoner_id=None, tier=None, ms=START, run_date=dt.date(2026, 6, 1)):
    return (seq, run_date, "GRANDMASTER", summoner_id, puuid, "n", 1, tier, at(ms))


def parsed(spark, *matches):
    return parse_match_files(files_frame(spark, [file_row(m) for m in matches]))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pairs_within_a_match(spark):
    docs = parsed(spark, match(participants=[
        participant("Bo", "JUNGLE", 100, True), participant("Ana", "TOP", 100, True),
        participant("Ana", "TOP", 200, False), participant("Cy", "JUNGLE", 200, False),
        participant(None, "TOP", 200, False), participant("Dee", "", 200, False)]),
        match("EUW1_2", duration=899))
    assert rows(C.matchups(docs).drop("patch")) == [
        ("JUNGLE", "Bo", "Cy", 1, 1, 1.0), ("JUNGLE", "Cy", "Bo", 1, 0, 0.0), ("TOP", "Ana", "Ana", 2, 1, 0.5)]
    stats = S.champion_stats(D.filter_valid(D.flatten_participants(docs)))
    assert rows(C.duo_synergy(docs, stats).drop("patch")) == [
        ("Ana", "TOP", "Bo", "JUNGLE", 1, 1, 1.0, 0.25), ("Ana", "TOP", "Cy", "JUNGLE", 1, 0, 0.0, -0.25)]


def test_a_full_match_has_twenty_duos(spark):
    docs = parsed(spark, match())
    stats = S.champion_stats(D.filter_valid(D.flatten_participants(docs)))
    assert C.duo_synergy(docs, stats).count() == 20


def test_tier_is_the_one_held_at_the_start(spark):
    docs = parsed(spark, match(start_ms=START, participants=[
        participant("Ana", puuid="p1"), participant("Bo", puuid="p2", summonerId="s2"),
        participant("Cy", puuid="p3", summonerId="")]))
    ladder = spark.createDataFrame([
        entry(1, "p1", tier="CHALLENGER", ms=START - 9), entry(2, "p1", tier=None, ms=START),
        entry(3, "p1", tier="CHALLENGER", ms=START + 1), entry(4, "p2", tier="GRANDMASTER", ms=START - 5),
        entry(5, None, "s2", tier="CHALLENGER", ms=START - 5), entry(6, "", "", tier="CHALLENGER", ms=START - 5)], LADDER)
    found = L.tier_stats(D.filter_valid(D.flatten_participants(docs)), ladder)
    assert rows(found.select("champion_name", "tier")) == [("Ana", "GRANDMASTER"), ("Bo", "CHALLENGER"), ("Cy", "NONE")]


def test_role_swap_follows_patch_numbers(spark):
    game = lambda i, version, role: match(f"EUW1_{i}", version=version, participants=[
        participant("Ana", role, puuid="p1", summonerId="s1" if i == 1 else None), participant("Bo", puuid="other")])
    docs = parsed(spark, game(1, "7.9.1", "UTILITY"), game(2, "7.9.1", "TOP"), game(3, "7.10.1", "TOP"),
                  game(4, "7.11.1", "BOTTOM"))
    ladder = spark.createDataFrame([entry(1, None, "s1")], LADDER)
    found = L.role_history(D.filter_valid(D.flatten_participants(docs)), ladder)
    assert rows(found.where("patch <> '7.9'")) == [
        ("p1", "7.10", "TOP", 1, 1.0, "TOP", "TOP", False), ("p1", "7.11", "BOTTOM", 1, 1.0, "BOTTOM", "TOP", True)]
    assert rows(found.where("patch = '7.9'")) == [
        ("p1", "7.9", "TOP", 1, 0.5, "TOP", None, None), ("p1", "7.9", "UTILITY", 1, 0.5, "TOP", None, None)]


@pytest.fixture
def two_runs(spark, scratch):
    """Landed tables of two runs: one of the first run's matches was not available then."""
    first, second = dt.date(2026, 6, 1), dt.date(2026, 6, 4)
    noon = lambda month, day: dt.datetime(2026, month, day, 12, tzinfo=dt.timezone.utc)
    run = lambda d: dt.datetime(d.year, d.month, d.day, 7, tzinfo=dt.timezone.utc)
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    save("ladder_entries", [entry(1, None, "s1", run_date=first), entry(2, None, "s1", run_date=second)], LADDER)
    save("summoner_lookups", [(1, "s1", 200, "p1", run(first))],
         "lookup_id long, summoner_id string, status int, puuid string, fetched_at timestamp")
    save("match_history", [("p1", "M1", 420, noon(5, 30), run(first)), ("p1", "M2", 420, noon(5, 31), run(first)),
                           ("p1", "M3", 420, noon(6, 2), run(second))],
         "puuid string, match_id string, queue_id int, game_start timestamp, listed_at timestamp")
    save("api_requests", [(1, first, "match", "M1", 200, 1, run(first)), (2, first, "match", "M2", 503, 3, run(first)),
                          (3, second, "match", "M2", 200, 1, run(second)), (4, second, "match", "M3", 200, 1, run(second))],
         "request_id long, run_date date, endpoint string, target string, status int, attempts int, requested_at timestamp")
    save("match_files", [file_row(match("M1"), str(first)), file_row(match("M2"), str(second)),
                         file_row(match("M3"), str(second))], FILES_SCHEMA)
    save("state_files", [], "path string, written_at timestamp, body string")
    return f"{scratch}/in"


def test_replay_carries_state_from_run_to_run(spark, two_runs, scratch):
    got = rows(jobs.crawl_history_replay(spark, two_runs, f"{scratch}/out"))
    assert got == [(dt.date(2026, 6, 1), 1, 1, 2, 2, 1, 1, 1, 1), (dt.date(2026, 6, 4), 1, 1, 3, 2, 2, 0, 3, 1)]
    state = {r.path.split("/")[-1]: r.body for r in spark.read.parquet(f"{scratch}/out/state").collect()}
    assert state == {"processed_matches.json": '["M1","M2","M3"]', "puuids.json": '{"s1":"p1"}'}
