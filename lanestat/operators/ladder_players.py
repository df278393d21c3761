"""Landed matches seen together with the ladder: tiers and roles of players.

A player is known by a puuid or a summoner id; a missing or empty id matches
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanestat.config import ROLES
from lanestat.functions.expressions import kda, patch_major, patch_minor
from lanestat.operators.discovery import blank_to_null

NO_TIER = "NONE"


def _standings(ladder: DataFrame, id_col: str) -> DataFrame:
    """All ladder entries of each id in one row.

    A player has an entry or two per crawl run, so the list stays short and a
    player of many matches meets a single row.
    """
    entry = F.struct("fetched_at", "entry_seq", F.coalesce("tier", "request_tier").alias("tier"),
                     F.expr("(unix_micros(fetched_at) + 999) div 1000").alias("from_ms"))
    return (ladder.select(blank_to_null(F.col(id_col)).alias(id_col), entry.alias("entry"))
            .filter(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.collect_list("entry").alias(f"by_{id_col}")))


def tier_stats(valid: DataFrame, ladder: DataFrame) -> DataFrame:
    """Champion statistics by the tier each player held when the match began.

    The player's newest ladder entry fetched by then decides; players without
    one, and matches without a start time, count under ``NONE``.
    """
    held = lambda c: f"array_max(filter({c}, e -> e.from_ms <= game_start_ms))"
    rows = (valid.filter(F.col("champion_name").isNotNull())
            .join(_standings(ladder, "puuid"), "puuid", "left")
            .join(_standings(ladder, "summoner_id"), "summoner_id", "left")
            .withColumn("entry", F.greatest(F.expr(held("by_puuid")), F.expr(held("by_summoner_id")))))
    return (rows.groupBy(F.coalesce("entry.tier", F.lit(NO_TIER)).alias("tier"),
                         "champion_name", "team_position", "patch")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"),
                 *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")])
            .select("tier", "champion_name", "team_position", "patch", "games", "wins",
                    (F.col("wins") / F.col("games")).alias("win_rate"),
                    kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("avg_kda")))


def role_history(valid: DataFrame, ladder: DataFrame) -> DataFrame:
    """Roles of each ladder player per patch, the main one, and whether it
    differs from the main role of the player's patch before.

    Ties for the main role go to the order of ``ROLES``, then to text order.
    """
    games = (valid.withColumn("puuid", blank_to_null(F.col("puuid")))
             .filter(F.col("puuid").isNotNull() & (F.col("patch") != F.lit("0.0"))
                     & patch_major(F.col("patch")).isNotNull())
             .groupBy("puuid", "summoner_id", "patch", "team_position").agg(F.count(F.lit(1)).alias("games")))
    listed = lambda c: ladder.select(blank_to_null(F.col(c)).alias(c)).filter(F.col(c).isNotNull()).distinct()
    players = (games.join(listed("puuid"), "puuid", "left_semi").select("puuid")
               .union(games.join(listed("summoner_id"), "summoner_id", "left_semi").select("puuid")).distinct())

    place = F.array_position(F.array(*[F.lit(r) for r in ROLES]), F.col("team_position"))
    order = F.struct((-F.col("games")).alias("fewer"), F.when(place > 0, place).otherwise(len(ROLES) + 1).alias("place"),
                     "team_position", "games")
    per_patch = (games.join(players, "puuid", "left_semi")
                 .groupBy("puuid", "patch", "team_position").agg(F.sum("games").alias("games"))
                 .groupBy("puuid", "patch").agg(F.array_sort(F.collect_list(order)).alias("roles"),
                                                F.sum("games").alias("patch_games"))
                 .withColumn("main_role", F.col("roles")[0]["team_position"])
                 .withColumn("number", patch_major(F.col("patch")).cast("long") * F.lit(1 << 31)
                             + patch_minor(F.col("patch"))))
    # One row per patch, however many matches the player has.
    earlier = Window.partitionBy("puuid").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    return (per_patch.withColumn("prev_main_role", F.last("main_role").over(earlier))
            .select("puuid", "patch", "patch_games", "main_role", "prev_main_role", F.inline("roles"))
            .select("puuid", "patch", "team_position", "games",
                    (F.col("games") / F.col("patch_games")).alias("role_share"), "main_role", "prev_main_role",
                    (F.col("main_role") != F.col("prev_main_role")).alias("role_swap")))
