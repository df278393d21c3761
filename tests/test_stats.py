"""Statistics and leaderboards on small invented games."""

import pytest
from pyspark.sql import functions as F

from lanestat.functions.expressions import half_up
from lanestat.operators import stats as S

VALID = ("match_id string, champion_name string, team_position string, win boolean, "
         "kills bigint, deaths bigint, assists bigint, game_duration bigint, patch string")


def game(match, name, won=True, score=(2, 4, 6), role="JUNGLE", patch="31.2"):
    return (match, name, role, won, *score, 1200, patch)


def stats(spark, rows):
    found = S.champion_stats(spark.createDataFrame(rows, VALID)).collect()
    return {(r.champion_name, r.team_position, r.patch): r for r in found}


def test_rates_of_a_patch(spark):
    # Owl plays three of four matches and wins one; Elk plays the fourth.
    rows = [game("a", "Owl", True, (7, 0, 2)), game("b", "Owl", False, (1, 6, 3)), game("c", "Owl", False, (0, 2, 11)),
            game("d", "Elk", True, (5, 0, 8))]
    found = stats(spark, rows)
    owl, elk = found["Owl", "JUNGLE", "31.2"], found["Elk", "JUNGLE", "31.2"]
    assert (owl.games_played, owl.wins, owl.win_rate, owl.pick_rate, owl.avg_kda) == (3, 1, 1 / 3, 0.75, 3.0)
    assert (elk.win_rate, elk.pick_rate, elk.avg_kda) == (1.0, 0.25, 13.0)  # no deaths count as one


def test_groups_are_apart_by_role_and_patch(spark):
    rows = [game("a", "Owl"), game("b", "Owl", role="TOP"), game("c", "Owl", patch="31.3"), game("d", "Owl", patch="31.3")]
    found = stats(spark, rows)
    assert {key[1:]: (r.games_played, r.pick_rate) for key, r in found.items()} == {
        ("JUNGLE", "31.2"): (1, 0.5), ("TOP", "31.2"): (1, 0.5), ("JUNGLE", "31.3"): (2, 1.0)}


def test_unnamed_champions_count_as_matches_only(spark):
    found = stats(spark, [game("a", "Owl"), game("b", None), game("c", None), game("c", "Owl")])
    assert list(found) == [("Owl", "JUNGLE", "31.2")] and found["Owl", "JUNGLE", "31.2"].pick_rate == 2 / 3


def test_a_match_landed_twice_is_one_match_with_twice_the_games(spark):
    row = stats(spark, [game("a", "Owl"), game("a", "Owl"), game("b", "Elk")])["Owl", "JUNGLE", "31.2"]
    assert (row.games_played, row.pick_rate) == (2, 1.0)


def test_no_rows_give_no_statistics(spark):
    assert stats(spark, []) == {}


@pytest.mark.parametrize("patches, newest", [
    (["8.24", "9.1", "9.3"], "9.3"), (["31.2", "31.19", "31.3"], "31.19"), (["0.0", "beta", "2.x", "1.1"], "1.1")])
def test_newest_patch(spark, patches, newest):
    frame = spark.createDataFrame([(p,) for p in patches], "patch string")
    assert [r.patch for r in S.current_patch(frame).collect()] == [newest]


@pytest.mark.parametrize("number, of, places, shown", [(1, 8, 2, 0.13), (3, 16, 3, 0.188), (2, 3, 3, 0.667), (0, 5, 2, 0.0), (9, 0, 2, None)])
def test_display_rounding_is_half_up(spark, number, of, places, shown):
    row = spark.range(1).select(half_up(F.lit(number), F.lit(of), places)).first()
    assert row[0] == shown


def season(spark):
    """Twelve matches: Fox wins 4 of 6, Hen 2 of 3, Yak 2 of 3, Cod 1 of 1."""
    results = {"Fox": [1, 1, 0, 1, 0, 1], "Hen": [1, 0, 1], "Yak": [0, 1, 1], "Cod": [1]}
    rows = [game(f"{name}{i}", name, bool(won), role="MIDDLE") for name, games in results.items() for i, won in enumerate(games)]
    return S.champion_counts(spark.createDataFrame(rows + [game("old", "Ape", patch="30.9")], VALID))


def test_estimates_stay_within_their_bounds(spark):
    valid = spark.range(60_000).selectExpr("concat('p', id % 20000) puuid", "concat('m', id div 2) match_id", "'31.2' patch")
    players, matches = S.approx_distinct_players_per_patch(valid).first(), S.approx_patch_match_counts(valid).first()
    assert abs(players.players - 20_000) <= 1_000 and players.matches == 30_000
    assert abs(matches.matches - 30_000) <= 600
