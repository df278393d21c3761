"""Pages of champions.  All champions and figures here are made up for the tests."""

import os

import pytest

from lanestat.operators import pairings as C
from lanestat.plans import raw_zone


def test_page_of_a_champion(spark):
    stats = spark.createDataFrame([
        ("Ana", "TOP", "9.1", 30, 12, 0.4, 0.3, 2.0), ("Ana", "JUNGLE", "9.1", 30, 18, 0.6, 0.3, 3.0),
        ("Ana", "MIDDLE", "9.1", 40, 10, 0.25, 0.4, 1.0), ("Bo", "TOP", "9.1", 1, 1, 1.0, 0.01, 5.0)],
        "champion_name string, team_position string, patch string, games_played long, wins long, win_rate double, "
        "pick_rate double, avg_kda double")
    matchups = spark.createDataFrame([
        ("MIDDLE", "Ana", "Cy", 10, 0.5), ("MIDDLE", "Ana", "Bo", 12, 0.5), ("MIDDLE", "Ana", "Dee", 10, 0.2),
        ("MIDDLE", "Ana", "Eve", 9, 0.0), ("TOP", "Ana", "Flo", 50, 0.1)],
        "team_position string, champion_name string, opponent_name string, games long, win_rate double")
    duos = spark.createDataFrame([
        ("Ana", "MIDDLE", "Bo", "TOP", 10, 0.1), ("Aba", "JUNGLE", "Ana", "MIDDLE", 10, 0.3),
        ("Ana", "MIDDLE", "Bo", "BOTTOM", 10, 0.1), ("Ana", "TOP", "Cy", "JUNGLE", 10, 0.9),
        ("Ana", "MIDDLE", "Cy", "JUNGLE", 9, 0.9)],
        "champion_a string, role_a string, champion_b string, role_b string, games long, synergy double")
    ana, bo = C.champion_pages(stats, matchups, duos).orderBy("champion").collect()
    assert ana[:6] == ("Ana", "9.1", 100, 40, 0.4, "MIDDLE")
    assert [tuple(r) for r in ana.roles] == [("MIDDLE", 40, 0.25, 0.4, 1.0), ("JUNGLE", 30, 0.6, 0.3, 3.0), ("TOP", 30, 0.4, 0.3, 2.0)]
    assert ana.counters == ["Dee", "Bo"]
    assert [tuple(p) for p in ana.partners] == [("Aba", "JUNGLE"), ("Bo", "BOTTOM")]
    assert (bo.main_role, bo.counters, [tuple(p) for p in bo.partners]) == ("TOP", [], [("Ana", "MIDDLE")])


def test_pages_agree_with_the_tables_behind_them(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    pages = raw_zone.champion_pages(spark, tables, f"{scratch}/pages").collect()
    patch = pages[0].patch
    of_patch = lambda query: [r for r in query(spark, tables).collect() if r.patch == patch]
    stats, versus, duos = map(of_patch, (raw_zone.champion_stats_all_partitions, raw_zone.patch_matchup_matrix,
                                         raw_zone.champion_duo_synergy))
    assert sorted(p.champion for p in pages) == sorted({r.champion_name for r in stats})
    for p in pages:
        assert p.games == sum(r.games_played for r in stats if r.champion_name == p.champion)
        met = [r for r in versus if (r.champion_name, r.team_position) == (p.champion, p.main_role) and r.games >= 10]
        assert p.counters == [r.opponent_name for r in sorted(met, key=lambda r: (r.win_rate, r.opponent_name))][:2]
        own = (p.champion, p.main_role)
        mates = ([(-r.synergy, r.champion_b, r.role_b) for r in duos if (r.champion_a, r.role_a) == own and r.games >= 10]
                 + [(-r.synergy, r.champion_a, r.role_a) for r in duos if (r.champion_b, r.role_b) == own and r.games >= 10])
        assert [tuple(m) for m in p.partners] == [m[1:] for m in sorted(mates)][:2]
    written = spark.read.json(f"{scratch}/pages")
    assert written.count() == len(pages) == len([f for f in os.listdir(f"{scratch}/pages") if f.startswith("page=")])


def test_no_matches_no_pages(spark, scratch):
    from lanestat.sources.tables import TABLE_SCHEMAS, table_path
    spark.createDataFrame([], TABLE_SCHEMAS["match_files"]).write.parquet(table_path(scratch, "match_files"))
    assert raw_zone.champion_pages(spark, scratch).collect() == []
