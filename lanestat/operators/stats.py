"""Champion statistics per champion, role and patch.

Everything is a grouped aggregation whose partial phase runs before the
shuffle (map-side combine), so the shuffle carries one row per group and
map task rather than one row per participant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanestat.config import MIN_GAMES
from lanestat.functions.expressions import kda, patch_major, patch_minor

STATS_COLUMNS = ["champion_name", "team_position", "patch", "games_played", "wins", "win_rate",
                 "pick_rate", "avg_kda"]
NUMBERS = ["games_played", "wins", "kills", "deaths", "assists"]


def patch_match_counts(valid: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid matches per patch, the pick-rate denominator.

    Rows with a null champion count; a match landed twice counts once.
    ``by`` adds scope columns (for example ``run_dir`` for per-run reports).
    """
    return valid.groupBy(*by, "patch").agg(F.count_distinct("match_id").alias("patch_matches"))


def count_base(valid: DataFrame, by: tuple[str, ...] = (), keep_unnamed: bool = False) -> DataFrame:
    """Sums per champion, role and patch, and one row for each match, in one
    aggregation.

    Every participant adds to its group and to a marker row of its match
    (``match_id`` set, ``is_match`` true).  Participants fold together before
    the shuffle; what moves is one row per group, match and map task.
    Participants without a champion name form a group only with
    ``keep_unnamed``; their matches always count.
    """
    none = F.lit(None)
    group = F.struct(F.lit(False).alias("is_match"), "champion_name", "team_position",
                     none.cast("string").alias("match_id"), F.lit(1).cast("long").alias("games_played"),
                     F.coalesce(F.col("win"), F.lit(False)).cast("int").cast("long").alias("wins"),
                     "kills", "deaths", "assists")
    match = F.struct(F.lit(True).alias("is_match"), none.cast("string").alias("champion_name"),
                     none.cast("string").alias("team_position"), "match_id",
                     *[none.cast("long").alias(n) for n in NUMBERS])
    rows = valid.select(*by, "patch", F.inline(F.array(group, match)))
    if not keep_unnamed:
        rows = rows.where("is_match OR champion_name IS NOT NULL")
    return (rows.groupBy(*by, "patch", "is_match", "champion_name", "team_position", "match_id")
            .agg(*[F.sum(n).alias(n) for n in NUMBERS]))


def counts_of(base: DataFrame, picks_per_match: int = 1, by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics from the rows of :func:`count_base`.

    One more aggregation per patch counts the matches and gathers the groups,
    of which a patch has at most one per champion and role.
    """
    group = F.struct("champion_name", "team_position", *NUMBERS)
    return (base.groupBy(*by, "patch")
            .agg(F.count_if(F.col("is_match") & F.col("match_id").isNotNull()).alias("patch_matches"),
                 F.collect_list(F.when(~F.col("is_match"), group)).alias("groups"))
            .select(*by, "patch", "patch_matches", F.inline("groups"))
            .transform(with_rates, picks_per_match))


def with_rates(counts: DataFrame, picks_per_match: int = 1) -> DataFrame:
    """Add win rate, pick rate and KDA to sums per group and ``patch_matches``."""
    return (counts.withColumn("picks_per_match", F.lit(picks_per_match).cast("long"))
            .withColumn("win_rate", F.col("wins") / F.col("games_played"))
            .withColumn("pick_rate", F.col("games_played")
                        / (F.col("picks_per_match") * F.col("patch_matches")))
            .withColumn("avg_kda", kda(F.col("kills"), F.col("deaths"), F.col("assists"))))


def champion_counts(valid: DataFrame, picks_per_match: int = 1,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics with the integer counts behind each rate.

    Besides the published columns, keeps ``kills``, ``deaths``,
    ``assists`` (sums) and ``patch_matches`` so that display rounding can
    work on exact ratios.  Null champions form no group but count in the
    per-patch denominator.  ``by`` adds scope columns to every key.
    """
    return counts_of(count_base(valid, by), picks_per_match, by)


def champion_stats(valid: DataFrame, picks_per_match: int = 1) -> DataFrame:
    """Win rate, pick rate and KDA per champion, role and patch.

    ``avg_kda`` is a ratio of sums, (Σkills + Σassists) / max(Σdeaths, 1).
    """
    return champion_counts(valid, picks_per_match).select(*STATS_COLUMNS)


def current_patch(stats: DataFrame, patch: str | None = None,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """The latest patch by integer (major, minor): one row, or one per scope
    value of ``by``.

    Patches whose parts are not integers are ignored; '0.0' loses to every
    real patch; games thresholds play no part.  An explicit ``patch``
    replaces the choice.
    """
    if patch is not None and not by:
        return stats.sparkSession.createDataFrame([(patch,)], "patch string")
    key = F.struct(patch_major(F.col("patch")).alias("major"),
                   patch_minor(F.col("patch")).alias("minor"), F.col("patch"))
    chosen = (stats.select(*by, "patch").filter(patch_major(F.col("patch")).isNotNull())
              .groupBy(*by).agg(F.max(key).alias("k"))
              .filter(F.col("k").isNotNull())
              .select(*by, F.col("k.patch").alias("patch")))
    if patch is not None:
        chosen = chosen.select(*by, F.lit(patch).alias("patch"))
    return chosen


def eligible_stats(stats: DataFrame, patch: DataFrame, min_games: int = MIN_GAMES,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the chosen patch with at least ``min_games`` games.

    ``patch`` comes from :func:`current_patch`: one row per scope value.
    Without a scope it is a single row, so broadcasting it is bounded by
    construction; with one, the planner decides.
    """
    chosen = patch if by else F.broadcast(patch)
    return (stats.join(chosen, [*by, "patch"], "left_semi")
            .filter(F.col("games_played") >= F.lit(min_games)))


def champion_role_share(stats: DataFrame) -> DataFrame:
    """Share of a champion's games on a patch played in each role."""
    w = Window.partitionBy("champion_name", "patch")
    return (stats.withColumn("champion_games", F.sum("games_played").over(w))
            .select("champion_name", "patch", "team_position", "games_played", "champion_games",
                    (F.col("games_played") / F.col("champion_games")).alias("role_share")))


def patch_trend(stats: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Change in win and pick rate from the same champion and role's previous
    patch, patches ordered by integer (major, minor)."""
    rows = (stats.filter(F.col("games_played") >= F.lit(min_games))
            .withColumn("major", patch_major(F.col("patch")))
            .withColumn("minor", patch_minor(F.col("patch")))
            .filter(F.col("major").isNotNull() & (F.col("patch") != F.lit("0.0"))))
    w = Window.partitionBy("champion_name", "team_position").orderBy("major", "minor", "patch")
    return (rows
            .withColumn("prev_patch", F.lag("patch").over(w))
            .withColumn("prev_win", F.lag("win_rate").over(w))
            .withColumn("prev_pick", F.lag("pick_rate").over(w))
            .select("champion_name", "team_position", "patch", "prev_patch", "win_rate",
                    (F.col("win_rate") - F.col("prev_win")).alias("delta_win_rate"),
                    "pick_rate",
                    (F.col("pick_rate") - F.col("prev_pick")).alias("delta_pick_rate")))


def player_champion_stats(valid: DataFrame) -> DataFrame:
    """Games, wins and K/D/A totals per player and champion.

    The hot account holds many rows of one key; the partial aggregation
    folds them per map task before the shuffle, so the hot key ships one
    row per task and champion.
    """
    return (valid.filter(F.col("puuid").isNotNull() & F.col("champion_name").isNotNull())
            .groupBy("puuid", "champion_name")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("win")).alias("wins"),
                 F.sum("kills").alias("kills"),
                 F.sum("deaths").alias("deaths"),
                 F.sum("assists").alias("assists"))
            .withColumn("kda", kda(F.col("kills"), F.col("deaths"), F.col("assists"))))


def approx_distinct_players_per_patch(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per patch, with the exact
    distinct match count.  ``rsd`` 0.01 keeps estimates well inside 5%."""
    # Apart from each other: together, Spark would build a sketch per match.
    players = valid.filter(F.col("puuid").isNotNull())
    sketched = players.groupBy("patch").agg(
        F.approx_count_distinct("puuid", rsd).cast("double").alias("players"))
    counted = players.groupBy("patch").agg(F.count_distinct("match_id").alias("matches"))
    return sketched.join(counted, "patch")


def approx_patch_match_counts(valid: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct matches per patch (within 2%)."""
    return (valid.groupBy("patch")
            .agg(F.approx_count_distinct("match_id", rsd).cast("double").alias("matches")))


def approx_kda_quantiles(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of per-game KDA per group.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    group's rows are never gathered; rank error is about 1/accuracy.
    """
    game_kda = kda(F.col("kills"), F.col("deaths"), F.col("assists"))
    return (valid.filter(F.col("champion_name").isNotNull())
            .withColumn("game_kda", game_kda)
            .groupBy("champion_name", "team_position", "patch")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.percentile_approx("game_kda", [0.5, 0.9], accuracy).alias("q"))
            .select("champion_name", "team_position", "patch", "games",
                    F.col("q")[0].alias("kda_p50"), F.col("q")[1].alias("kda_p90")))


def unique_counts_over_runs(summaries: DataFrame) -> DataFrame:
    """Estimated distinct matches and players of every range of runs.

    ``summaries`` has one row of sketches per run folder.  Going from a range's
    first run to later ones, each sketch is united with the ones before it.
    """
    last = summaries.select(F.col("run_dir").alias("to_run"), "matches", "players")
    pairs = summaries.select(F.col("run_dir").alias("from_run")).join(last, F.col("from_run") <= F.col("to_run"))
    so_far = Window.partitionBy("from_run").orderBy("to_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)).cast("double").alias(name)
    return pairs.select("from_run", "to_run", F.count(F.lit(1)).over(so_far).alias("runs"), estimate("matches"), estimate("players"))
