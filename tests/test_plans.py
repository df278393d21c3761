"""Physical-plan properties that matter at scale."""

import os
import re

import pytest

from lanestat.plans import crawl, raw_zone


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_statistics_plan_has_no_python_and_reads_only_bodies(spark, tables):
    plan = executed(raw_zone.champion_stats(spark, tables))
    assert "Python" not in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<body:string>" in line for line in scans)


def test_history_filters_reach_the_scan(spark, tables):
    plan = executed(crawl.history_window(spark, tables))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(queue_id,420)" in scan and "GreaterThanOrEqual(game_start" in scan


def test_roster_filters_reach_the_scan(spark, tables):
    plan = executed(crawl.union_rosters(spark, tables))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(run_date" in scan


def test_hot_players_are_ranked_in_parts_before_they_meet(spark, tables):
    plan = executed(crawl.recent_matches_per_player(spark, tables))
    # Two rankings, each with a limit below its exchange and one above.
    assert plan.count("WindowGroupLimit") == 4
    assert re.search(r"hashpartitioning\(puuid#\d+, part#", plan)


def test_statistics_parse_every_file_once(spark, tables):
    plan = executed(raw_zone.champion_stats(spark, tables))
    assert plan.count("FileScan parquet") == 1 and len(re.findall("(?i)parse_?json", plan)) == 1


@pytest.mark.parametrize("query", [raw_zone.top_per_role, raw_zone.ranked_by_role])
def test_leaderboards_read_stored_statistics(spark, tables, query):
    assert "FileScan parquet" not in executed(query(spark, tables))


def test_sketches_are_built_per_patch(spark, tables):
    plan = executed(raw_zone.approx_distinct_players_per_patch(spark, tables))
    sketches = [line for line in plan.split("\n") if "approx_count_distinct" in line]
    assert sketches and all("match_id" not in line.split("functions=")[0] for line in sketches)
