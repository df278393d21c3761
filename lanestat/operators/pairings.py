"""Champions against each other and with each other.

A match document lists all of its players, so their pairs are formed inside
the row: nothing is joined or shuffled before the counts are folded together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanestat.config import MIN_GAME_DURATION_S
from lanestat.functions.expressions import patch_of
from lanestat.operators.documents import valid_documents

# Games that a pair needs before a champion's page names it.
MIN_PAIR_GAMES = 10

# Sorted by champion and role, so the first of two players comes first in text order.
_PLAYERS = """
array_sort(transform(
  filter(participants, p -> p.team_position <> '' AND p.champion_name IS NOT NULL AND p.team_id IS NOT NULL),
  p -> named_struct('champion', p.champion_name, 'role', p.team_position, 'team', p.team_id, 'win', p.win)))
"""

_OPPONENTS = """
flatten(transform(players, a -> transform(
  filter(players, b -> b.role = a.role AND b.team <> a.team),
  b -> named_struct('team_position', a.role, 'champion_name', a.champion, 'opponent_name', b.champion,
                    'win', a.win))))
"""

_TEAMMATES = """
flatten(transform(players, (a, i) -> transform(
  filter(slice(players, i + 2, size(players)), b -> b.team = a.team),
  b -> named_struct('champion_a', a.champion, 'role_a', a.role, 'champion_b', b.champion, 'role_b', b.role,
                    'win', a.win AND b.win))))
"""


def _pair_counts(docs: DataFrame, pairs: str, keys: list[str]) -> DataFrame:
    players = (valid_documents(docs).filter(F.col("game_duration") >= F.lit(MIN_GAME_DURATION_S))
               .select(patch_of(F.col("game_version")).alias("patch"), F.expr(_PLAYERS).alias("players")))
    return (players.select("patch", F.inline(F.expr(pairs)))
            .groupBy("patch", *keys)
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))


def matchups(docs: DataFrame) -> DataFrame:
    """Results of each champion against each opponent in the same role.

    ``docs`` holds one document per match.  Each pair counts from both sides,
    so a champion that meets itself has two games.
    """
    return _pair_counts(docs, _OPPONENTS, ["team_position", "champion_name", "opponent_name"])


def duo_synergy(docs: DataFrame, stats: DataFrame) -> DataFrame:
    """Win rate of two champions as teammates, and how far it lies above the
    mean of what each wins in its role (``stats``) on that patch."""
    alone = lambda side: stats.select("patch", F.col("champion_name").alias(f"champion_{side}"),
                                      F.col("team_position").alias(f"role_{side}"),
                                      F.col("win_rate").alias(f"alone_{side}"))
    keys = ["champion_a", "role_a", "champion_b", "role_b"]
    return (_pair_counts(docs, _TEAMMATES, keys)
            .join(alone("a"), ["patch", "champion_a", "role_a"])
            .join(alone("b"), ["patch", "champion_b", "role_b"])
            .select("patch", *keys, "games", "wins", "win_rate",
                    (F.col("win_rate") - (F.col("alone_a") + F.col("alone_b")) / 2).alias("synergy")))


def _best_two(rows: DataFrame, order: list, item) -> DataFrame:
    """The first two ``item`` of each champion in ``order``, of pairs seen often enough."""
    # A champion has at most one row for each other champion and role.
    ranked = F.array_sort(F.collect_list(F.struct(*order, item.alias("item"))))
    return (rows.filter(F.col("games") >= F.lit(MIN_PAIR_GAMES)).groupBy("champion")
            .agg(F.slice(ranked, 1, 2)["item"].alias("best")))


def champion_pages(stats: DataFrame, matchups: DataFrame, duos: DataFrame) -> DataFrame:
    """One page per champion of ``stats``, which hold a single patch, as do the pairs.

    The main role is the one most played.  Counters are the two opponents against
    whom the champion wins least in that role; partners the two teammates with the
    highest synergy.  Pairs of fewer than ``MIN_PAIR_GAMES`` games count for neither.
    """
    # Five roles at most for each champion.
    by_games = F.array_sort(F.collect_list(F.struct(
        (-F.col("games_played")).alias("place"), "team_position", F.col("games_played").alias("games"),
        "win_rate", "pick_rate", "avg_kda")))
    pages = (stats.groupBy(F.col("champion_name").alias("champion"), "patch")
             .agg(F.sum("games_played").alias("games"), F.sum("wins").alias("wins"), by_games.alias("roles"))
             .withColumn("roles", F.transform("roles", lambda r: r.dropFields("place")))
             .withColumn("main_role", F.col("roles")[0]["team_position"]))
    main = pages.select("champion", F.col("main_role").alias("role"))
    counters = _best_two(
        matchups.select(F.col("champion_name").alias("champion"), F.col("team_position").alias("role"),
                        "opponent_name", "games", "win_rate").join(main, ["champion", "role"], "left_semi"),
        ["win_rate", "opponent_name"], F.col("opponent_name"))
    side = lambda own, other: duos.select(
        F.col(f"champion_{own}").alias("champion"), F.col(f"role_{own}").alias("role"),
        F.col(f"champion_{other}").alias("partner"), F.col(f"role_{other}").alias("partner_role"), "games", "synergy")
    partners = _best_two(
        side("a", "b").union(side("b", "a")).distinct().join(main, ["champion", "role"], "left_semi"),
        [(-F.col("synergy")).alias("place"), "partner", "partner_role"],
        F.struct(F.col("partner").alias("champion"), F.col("partner_role").alias("team_position")))
    return (pages.join(counters.withColumnRenamed("best", "counters"), "champion", "left")
            .join(partners.withColumnRenamed("best", "partners"), "champion", "left")
            .select("champion", "patch", "games", "wins", (F.col("wins") / F.col("games")).alias("win_rate"),
                    "main_role", "roles", F.coalesce("counters", F.array().cast("array<string>")).alias("counters"),
                    F.coalesce("partners", F.array().cast("array<struct<champion:string,team_position:string>>"))
                    .alias("partners")))
