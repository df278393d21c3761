"""Stored documents, summaries, the audit and one run's reports, on made-up matches."""

import datetime as dt
import json
import os

import pytest
from docs_factory import ROLES, file_row, files_frame, match, participant

from lanestat.operators import documents as D
from lanestat.operators import stats as S
from lanestat.plans import jobs
from lanestat.sources.document_store import DocumentStore
from lanestat.sources.documents import parse_match_files
from lanestat.sources.tables import TABLE_SCHEMAS

T = dt.datetime(2026, 7, 20, 8, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def sides(match_id, blue=True, **kw):
    """Five players a side; the blue top laner is Aatrox."""
    team = lambda name, side, won: [participant("Aatrox" if (name, r) == ("B", "TOP") else f"{name}{r}", r, side, won, 4, 2, 3)
                                    for r in ROLES]
    return match(match_id, participants=team("B", 100, blue) + team("R", 200, not blue), **kw)


def rows(spark, docs):
    return sorted(tuple(r) for r in D.flatten_participants(docs).select(*D.PARTICIPANT_COLUMNS).collect())


OLD = [file_row(sides("M1"), "2026-07-13", modified=T - HOUR), file_row(sides("M2"), "2026-07-20", modified=T),
       file_row("{", "2026-07-20", modified=T)]
NEW = [file_row(sides("M3"), "2026-07-20", modified=T + HOUR), file_row(sides("M4"), "2026-07-27", modified=T + HOUR),
       file_row("", "debug", modified=T + HOUR)]


def test_refresh_adds_only_what_arrived(spark, scratch):
    files, store = files_frame(spark, OLD + NEW), DocumentStore(spark, scratch)
    assert store.refresh(files, T) == {"files": 3, "malformed_files": 1, "rows_parsed": 20, "rows_filtered": 0}
    first = sorted(str(p) for p, _, names in os.walk(scratch) for _ in names)
    assert store.refresh(files)["files"] == 3
    assert store.refresh(files) == {"files": 0, "malformed_files": 0, "rows_parsed": 0, "rows_filtered": 0}
    assert rows(spark, store.documents()) == rows(spark, parse_match_files(files))
    assert sorted(tuple(r) for r in store.changes(T).collect()) == [
        ("2026-07-13", "kept", 1, 0, 10, 10), ("2026-07-20", "updated", 3, 1, 10, 20),
        ("2026-07-27", "added", 1, 1, 0, 10), ("debug", "added", 1, 1, 0, 0)]
    assert [p for p in first if not os.path.isdir(p)] == []


def test_one_run_is_read_alone_and_not_parsed_again(spark, scratch):
    store = DocumentStore(spark, scratch)
    store.refresh(files_frame(spark, OLD + NEW))
    stats = S.champion_stats(D.filter_valid(D.flatten_participants(store.documents("2026-07-20"))))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "(run_dir#" in plan.split("PartitionFilters: ")[1].split("]")[0] and "parse_json" not in plan
    assert {r.games_played for r in stats.collect()} == {2}


def test_unique_counts_over_runs(spark, scratch):
    store = DocumentStore(spark, scratch)
    player = lambda *ids, **kw: match(participants=[participant() | {"puuid": i} for i in ids], **kw)
    files = [file_row(player("a", "b", match_id="M1"), "2026-07-13", modified=T), file_row(player("b", "c", match_id="M2"), "2026-07-20", modified=T),
             file_row("{", "2026-07-21", modified=T), file_row(player("z", match_id="M8", duration=899), "2026-07-21", modified=T),
             file_row(player("x", match_id="M9"), "debug", modified=T)]
    store.refresh(files_frame(spark, files))
    store.summarise()
    late = file_row(player("a", "d", "", match_id="M1"), "2026-07-20", file_name="again.json", modified=T + HOUR)
    store.refresh(files_frame(spark, files + [late]))
    for _ in range(2):
        store.summarise()
    assert sorted(tuple(r) for r in S.unique_counts_over_runs(store.summaries()).collect()) == [
        ("2026-07-13", "2026-07-13", 1, 1, 2), ("2026-07-13", "2026-07-20", 2, 2, 4), ("2026-07-13", "2026-07-21", 3, 2, 4),
        ("2026-07-20", "2026-07-20", 1, 2, 4), ("2026-07-20", "2026-07-21", 2, 2, 4), ("2026-07-21", "2026-07-21", 1, 0, 0)]


def test_unique_counts_are_close_for_many_players(spark):
    ids = spark.range(300_000).selectExpr("concat('2026-07-', 10 + id % 3) as run_dir", "cast(id % 140000 as string) as id")
    some = ids.groupBy("run_dir").agg(S.F.hll_sketch_agg("id", 16).alias("matches"), S.F.hll_sketch_agg("id", 16).alias("players"))
    whole = S.unique_counts_over_runs(some).where("runs = 3").first()
    assert abs(whole.players - 140_000) < 0.02 * 140_000


@pytest.fixture
def tables(spark, scratch):
    """A run of 12 matches on one patch and one on an older, a remake and a broken file."""
    files = [sides(f"M{i}", blue=i < 9) for i in range(12)] + [sides("M12", version="31.1.1"), sides("M13", duration=899)]
    as_of, run = dt.datetime(2026, 7, 27, 6, tzinfo=dt.timezone.utc), dt.date(2026, 7, 27)
    entry = lambda i, tier, asked: (i, run, asked, 1, None, f"p{i}", "Made Up", 1, tier, "I", 1, 1, as_of)
    content = {
        "ladder_entries": [entry(1, "CHALLENGER", "CHALLENGER"), entry(2, None, "GRANDMASTER"), entry(3, "GRANDMASTER", "GRANDMASTER")],
        "summoner_lookups": [], "api_requests": [], "raw_matches": [],
        "match_history": [(f"p{p}", f"M{m}", 420, as_of - HOUR * m, as_of) for p in (1, 2) for m in range(1, 8)],
        "match_files": [file_row(f, "2026-07-27", modified=as_of + HOUR) for f in files] + [file_row("[]", "2026-07-27", modified=as_of)]
                       + [file_row(sides("M1"), "2026-07-20", modified=T)],
        "state_files": [("cache/shard-00000/processed_matches.json", T, json.dumps(["M1", "M2", "M99"]))],
    }
    for name, some in content.items():
        spark.createDataFrame(some, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_audit_counts_one_run(spark, tables):
    assert dict(map(tuple, jobs.run_audit(spark, tables).collect())) == {
        "entries_challenger": 1, "entries_grandmaster": 2, "ids_total": 5, "ids_processed": 2, "ids_new": 3, "files": 15,
        "malformed_files": 1, "rows_parsed": 140, "rows_filtered": 10, "stat_groups": 20, "patches": 2, "champions": 10}


def test_reports_of_one_run(spark, tables, tmp_path):
    out = str(tmp_path / "reports")
    flat = {(r.team_position, r.rank): r for r in jobs.meta_report(spark, tables, output=out).collect()}
    assert len(flat) == 10
    best = flat["TOP", 1]
    assert (best.champion, best.games, best.wins, best.patch) == ("Aatrox", 12, 9, "31.2")
    assert (best.win_rate, best.pick_rate, best.avg_kda) == (0.75, 1.0, 3.5)
    assert flat["TOP", 2].win_rate == 0.25
    summary = spark.read.json(f"{out}/meta_summary").first()
    assert (summary.patch, summary.total_matches, summary.total_champions_tracked, summary.last_updated) == (
        "31.2", 13, 10, "2026-07-27T12:00:00Z")
    top = spark.read.json(f"{out}/top_champions").first()
    assert [r.name if "name" in r else r.champion for r in top.TOP] == ["Aatrox", "RTOP"]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("2026-07-27", "broken.json", "unparseable")]
    store = DocumentStore(spark, str(tmp_path / "store"))
    store.refresh(spark.read.schema(TABLE_SCHEMAS["match_files"]).parquet(f"{tables}/match_files.parquet"))
    again = jobs.meta_report(spark, tables, output=str(tmp_path / "again"), store=store).collect()
    assert sorted(again) == sorted(flat.values())


def test_folder_without_a_real_date_takes_that_of_its_newest_file(spark):
    docs = files_frame(spark, [file_row("{}", "2026-13-40", modified=T), file_row("{}", "2026-13-40", modified=T - 30 * HOUR)])
    assert jobs.run_date_of(docs, "2026-13-40") == dt.date(2026, 7, 20)
    assert jobs.run_date_of(docs, "2026-02-03") == dt.date(2026, 2, 3)
