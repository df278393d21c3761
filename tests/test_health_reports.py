"""Reports on landed files, requests and state.  All rows here are made up for the tests."""

import datetime as dt
import hashlib
import json

import pytest
from docs_factory import file_row, files_frame, match, participant

from lanestat.operators import discovery as X
from lanestat.operators import documents as D
from lanestat.operators import stats as S
from lanestat.plans import raw_zone
from lanestat.sources.documents import parse_match_files
from lanestat.sources.tables import TABLE_SCHEMAS, table_path

DAY = dt.date(2026, 4, 6)
STATS = ("champion_name string, team_position string, patch string, games_played long, wins long, win_rate double, "
         "pick_rate double, avg_kda double")


def at(hour, day=6):
    return dt.datetime(2026, 4, day, hour, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def docs(spark):
    return parse_match_files(files_frame(spark, [
        file_row(match("M1"), "2026-04-06", modified=at(7)), file_row(match("M1"), "2026-04-13", modified=at(8)),
        file_row(match("M2"), "2026-04-06", modified=at(9)), file_row(match("M2", duration=1501), "debug", modified=at(9)),
        file_row("", "2026-04-06", "M3.json", at(6)), file_row("{", "2026-04-06", "M4.json", at(6)),
        file_row(match("M5", duration=...), "2026-04-06", modified=at(6))])).checkpoint()


def test_malformed_files_by_folder_and_reason(docs):
    assert rows(D.quarantine_summary(docs)) == [
        ("2026-04-06", "missing_field", 1, 0.2), ("2026-04-06", "unparseable", 2, 0.4)]


def test_inventory_of_folders(docs):
    found = {r.run_dir: r for r in D.raw_zone_inventory(docs).collect()}
    assert {k: (r.files, r.empty_files, r.malformed, r.passed, r.date_shaped) for k, r in found.items()} == {
        "2026-04-06": (5, 1, 3, False, True), "2026-04-13": (1, 0, 0, True, True), "debug": (1, 0, 0, True, False)}
    assert found["2026-04-13"].bytes == len(json.dumps(match("M1"), indent=2))


def test_matches_in_several_files(docs):
    assert rows(D.duplicate_landings(docs)) == [
        ("M1", 2, ["2026-04-06", "2026-04-13"], True), ("M2", 2, ["2026-04-06", "debug"], False)]


def test_listed_matches_without_a_valid_document(spark, docs):
    history = spark.createDataFrame([
        ("p1", "M5", 420, at(1), at(3)), ("p2", "M5", 420, at(1), at(2)), ("p2", "M5", 420, at(1), at(2)),
        ("p1", "M1", 420, at(1), at(2)), ("p1", "M9", 420, at(1), at(2)), ("p1", "M8", 450, at(1), at(2))],
        TABLE_SCHEMAS["match_history"])
    requests = spark.createDataFrame([(1, DAY, "match", "M5", 503, 3, at(4)), (2, DAY, "match", "M5", 200, 1, at(5))],
                                     TABLE_SCHEMAS["api_requests"])
    found = X.unlanded_matches(history, D.valid_documents(docs), requests)
    assert rows(found.select("match_id", "players", "last_status").na.fill(0)) == [("M5", 2, 200), ("M9", 1, 0)]


def test_failed_requests(spark):
    requests = spark.createDataFrame([
        (1, DAY, "match_ids", "p1", 503, 3, at(4)), (2, DAY, "match_ids", "p1", 404, 1, at(4)),
        (3, DAY, "match_ids", "p2", 200, 2, at(4)), (4, DAY, "match", "p1", 503, 3, at(4))], TABLE_SCHEMAS["api_requests"])
    assert rows(X.failed_player_tags(requests)) == [(DAY, hashlib.sha256(b"p1").hexdigest()[:8], 2, 2)]
    assert rows(X.request_outcome_summary(requests)) == [(DAY, "match", 1, 0, 0, 1, 1, 3), (DAY, "match_ids", 3, 1, 1, 1, 2, 6)]


def test_roster_keeps_repeated_players_and_fills_tiers(spark):
    entry = lambda seq, day, asked, summoner, puuid, tier: (
        seq, day, asked, 1, summoner, puuid, "n", 5, tier, "I", 1, 1, at(6))
    ladder = spark.createDataFrame([
        entry(1, DAY, "CHALLENGER", "s1", "", None), entry(2, DAY, "CHALLENGER", "s1", "", None),
        entry(3, DAY, "GRANDMASTER", "", "p2", "CHALLENGER"), entry(4, dt.date(2026, 4, 13), "CHALLENGER", "s3", None, None)],
        TABLE_SCHEMAS["ladder_entries"])
    found = X.union_rosters(ladder, DAY).orderBy("entry_seq").select("entry_seq", "summoner_id", "puuid", "tier").collect()
    assert [tuple(r) for r in found] == [(1, "s1", None, "CHALLENGER"), (2, "s1", None, "CHALLENGER"), (3, None, "p2", "CHALLENGER")]


def test_later_snapshot_of_the_identity_cache_wins(spark):
    state = spark.createDataFrame([
        ("cache/shard-00000/puuids.json", at(6), '{"s1": "lost", "s2": "old"}'),
        ("cache/shard-00000/puuids.json", at(7), '{"s2": "p2"}'), ("cache/shard-00001/puuids.json", at(8), '{"s2": "p9", "s3": "p3"}'),
        ("cache/shard-00001/processed_matches.json", at(9), '["M1"]')], TABLE_SCHEMAS["state_files"])
    assert rows(X.load_identity_cache(state)) == [("s2", "p9"), ("s3", "p3")]


def test_latest_run_folder(spark, scratch):
    def land(name, folders):
        files_frame(spark, [file_row("{}", f, "a.json") for f in folders]).write.parquet(table_path(f"{scratch}/{name}", "match_files"))
        return raw_zone.latest_partition(spark, f"{scratch}/{name}")
    found = land("some", ["2026-04-06", "2026-04-13", "debug", "2026-07-27_old"])
    assert rows(found) == [("2026-04-13", "a.json", "{}")]
    with pytest.raises(raw_zone.NoRunFolder):
        land("stray", ["debug"])


def test_totals_of_a_player(spark):
    games = parse_match_files(files_frame(spark, [
        file_row(match("M1", participants=[participant("Owl", puuid="p1", kills=3, deaths=0, assists=2), participant("Elk", puuid="p2")])),
        file_row(match("M2", participants=[participant("Owl", puuid="p1", win=False, kills=1, deaths=4, assists=2)]))]))
    found = S.player_champion_stats(D.filter_valid(D.flatten_participants(games)))
    assert rows(found) == [("p1", "Owl", 2, 1, 4, 4, 4, 2.0), ("p2", "Elk", 1, 1, 1, 1, 1, 2.0)]
