"""Display forms of the leaderboards and the run summary.

Rounding happens here, after ranking, on the exact integer ratios kept by
:func:`lanestat.operators.stats.champion_counts`: rates to 3 places and
KDA to 2, half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanestat.config import REGION, REPORT_HOUR_UTC, ROLES, TIERS
from lanestat.functions.expressions import half_up

TOP_RECORD = "struct<champion:string,win_rate:double,pick_rate:double,avg_kda:double,games:bigint>"
FULL_RECORD = ("struct<champion:string,win_rate:double,pick_rate:double,avg_kda:double,"
               "games:bigint,team_position:string,patch:string,wins:bigint>")


def display_win_rate() -> Column:
    return half_up(F.col("wins"), F.col("games_played"), 3)


def display_pick_rate() -> Column:
    return half_up(F.col("games_played"), F.col("picks_per_match") * F.col("patch_matches"), 3)


def display_kda() -> Column:
    return half_up(F.col("kills") + F.col("assists"), F.greatest(F.col("deaths"), F.lit(1)), 2)


def flat_report(ranked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Ranked rows in display form: renamed and rounded, one row per rank."""
    return ranked.select(*by, "team_position", F.col("rank").cast("int").alias("rank"),
                         F.col("champion_name").alias("champion"),
                         F.col("games_played").alias("games"), "wins",
                         display_win_rate().alias("win_rate"),
                         display_pick_rate().alias("pick_rate"),
                         display_kda().alias("avg_kda"), "patch")


def role_slots(scopes: DataFrame, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Every configured role with its report order, for each scope row.

    The roles are a literal array exploded per scope row (five rows each),
    so no cross join is involved.
    """
    slots = F.array(*[F.struct(F.lit(r).alias("team_position"), F.lit(i + 1).alias("role_order"))
                      for i, r in enumerate(roles)])
    return (scopes.select("*", F.explode(slots).alias("_slot"))
            .select(*scopes.columns, "_slot.team_position", "_slot.role_order"))


def nest_by_role(ranked: DataFrame, record: Column, record_type: str,
                 roles: tuple[str, ...] = ROLES, by: tuple[str, ...] = (),
                 scopes: DataFrame | None = None) -> DataFrame:
    """One row per configured role (per scope) with its records in rank order.

    A role with no rows gets an empty list.  Lists are bounded by the
    champion roster, so collecting one role's records is safe.  ``scopes``
    lists the scope values to report (by default those present in
    ``ranked``).
    """
    spark = ranked.sparkSession
    nested = (ranked.groupBy(*by, "team_position")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"),
                                                        record.alias("rec")))).alias("items"))
              .select(*by, "team_position",
                      F.transform("items", lambda x: x["rec"]).alias("records")))
    if scopes is None:
        scopes = ranked.select(*by).distinct() if by else spark.range(1).select()
    empty = F.array().cast(f"array<{record_type}>")
    return (role_slots(scopes, roles).join(nested, [*by, "team_position"], "left")
            .select(*by, "team_position", "role_order",
                    F.coalesce(F.col("records"), empty).cast(f"array<{record_type}>")
                    .alias("records")))


def top_champions_report(top: DataFrame, roles: tuple[str, ...] = ROLES,
                         by: tuple[str, ...] = (), scopes: DataFrame | None = None) -> DataFrame:
    """Five rows, one per role, each with its top champions in display form."""
    record = F.struct(F.col("champion_name").alias("champion"),
                      display_win_rate().alias("win_rate"),
                      display_pick_rate().alias("pick_rate"),
                      display_kda().alias("avg_kda"),
                      F.col("games_played").alias("games"))
    return nest_by_role(top, record, TOP_RECORD, roles, by, scopes)


def champions_by_role_report(ranked: DataFrame, roles: tuple[str, ...] = ROLES,
                             by: tuple[str, ...] = (),
                             scopes: DataFrame | None = None) -> DataFrame:
    """Five rows, one per role, each listing every eligible champion."""
    record = F.struct(F.col("champion_name").alias("champion"),
                      display_win_rate().alias("win_rate"),
                      display_pick_rate().alias("pick_rate"),
                      display_kda().alias("avg_kda"),
                      F.col("games_played").alias("games"),
                      "team_position", "patch", "wins")
    return nest_by_role(ranked, record, FULL_RECORD, roles, by, scopes)


def format_utc(ts: dt.datetime) -> str:
    """yyyy-MM-ddTHH:mm:ssZ in UTC."""
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def meta_summary(valid: DataFrame, stats: DataFrame, patch: DataFrame, as_of: dt.datetime,
                 region: str = REGION, tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """The one-record summary of a run.

    ``total_matches`` spans every patch; ``total_champions_tracked`` counts
    champions of the current patch with no games threshold.
    """
    matches = valid.agg(F.count_distinct("match_id").alias("total_matches"))
    champions = (stats.join(F.broadcast(patch), "patch", "inner")
                 .groupBy("patch")
                 .agg(F.count_distinct("champion_name").alias("total_champions_tracked")))
    # Both sides hold exactly one row; joining on a constant keeps it an
    # equi-join of two one-row frames.
    one = F.lit(1).alias("_one")
    return (champions.select("*", one).join(matches.select("*", one), "_one")
            .select("patch", F.lit(region).alias("region"),
                    F.array(*[F.lit(t) for t in tiers]).alias("tiers"),
                    "total_matches", "total_champions_tracked",
                    F.lit(format_utc(as_of)).alias("last_updated")))


def run_summaries(base: DataFrame, patch: DataFrame, region: str = REGION,
                  tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """The summary of every run folder, stamped at the report hour of its date.

    ``base`` has the rows of :func:`lanestat.operators.stats.count_base` and
    ``patch`` the current patch, both per ``run_dir``.
    """
    matches = base.groupBy("run_dir").agg(F.count_distinct("match_id").alias("total_matches"))
    champions = base.join(patch, ["run_dir", "patch"]).groupBy("run_dir", "patch").agg(
        F.count_distinct("champion_name").alias("total_champions_tracked"))
    return matches.join(champions, "run_dir").select(
        "run_dir", "patch", F.lit(region).alias("region"), F.array(*[F.lit(t) for t in tiers]).alias("tiers"),
        "total_matches", "total_champions_tracked",
        F.concat("run_dir", F.lit(f"T{REPORT_HOUR_UTC:02d}:00:00Z")).alias("last_updated"))


def report_document(report: DataFrame, by: tuple[str, ...] = (),
                    roles: tuple[str, ...] = ROLES) -> DataFrame:
    """A report by role as one record per scope with a list for each role."""
    if "team_position" not in report.columns:
        return report
    return report.groupBy(*by).pivot("team_position", list(roles)).agg(F.first("records"))


def write_report(report: DataFrame, path: str, by: tuple[str, ...] = ()) -> None:
    """Write a report as one JSON document, replacing the previous one.

    With ``by`` there is a folder and a document for each scope.  A document
    holds five roles or one summary record, so one partition is enough.
    """
    writer = report_document(report, by).coalesce(1).write.mode("overwrite")
    (writer.partitionBy(*by) if by else writer).json(path)


def publish(report: DataFrame, path: str) -> DataFrame:
    """Write the document and return the report's rows as they were written."""
    rows = report.checkpoint()
    write_report(rows, path)
    return rows
