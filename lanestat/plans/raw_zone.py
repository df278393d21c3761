"""Raw-zone queries over a folder of landed tables.

Each function takes ``(spark, tables_dir)``, reads the landed
``match_files`` table and returns a lazy DataFrame; nothing is collected.
All of them share one parse of the bodies
(:func:`lanestat.sources.documents.parse_match_files`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanestat import config
from lanestat.functions.expressions import is_run_dir, patch_of
from lanestat.operators import documents as D
from lanestat.operators import ladder_players as L
from lanestat.operators import pairings as C
from lanestat.operators import ranking as R
from lanestat.operators import reports as P
from lanestat.operators import stats as S
from lanestat.sources.document_store import DocumentStore
from lanestat.sources.documents import parse_match_files
from lanestat.session import new_run_folder, work_dir
from lanestat.sources.tables import read_table

# When the stored documents were brought up to date last.
LAST_REFRESH = "2026-07-20T08:00:00+00:00"


class NoRunFolder(RuntimeError):
    """No folder of run-date shape exists in the raw zone."""


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_match_files(read_table(spark, tables_dir, "match_files"))


def participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flatten_participants(documents(spark, tables_dir))


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.filter_valid(participants(spark, tables_dir))


def scan_match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.scan_match_files(documents(spark, tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.quarantine_malformed(documents(spark, tables_dir))


def malformed_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.malformed_gate(documents(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.quarantine_summary(documents(spark, tables_dir))


def raw_zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.raw_zone_inventory(documents(spark, tables_dir))


def team_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.team_consistency_check(documents(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_landings(documents(spark, tables_dir))


def dedupe_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedupe_match_documents(documents(spark, tables_dir))


def flatten_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return participants(spark, tables_dir).select(*D.PARTICIPANT_COLUMNS)


def derive_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.derive_patch(documents(spark, tables_dir))


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_rows(spark, tables_dir).select(*D.PARTICIPANT_COLUMNS)


def patch_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.patch_match_counts(valid_rows(spark, tables_dir))


def champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.champion_stats(valid_rows(spark, tables_dir))


def current_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_patch(S.champion_stats(valid_rows(spark, tables_dir)))


def _eligible_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A few thousand rows; stored so that choosing the patch and reading its
    # rows don't parse the files twice.
    work_dir(spark)
    counts = S.champion_counts(valid_rows(spark, tables_dir)).checkpoint()
    return S.eligible_stats(counts, S.current_patch(counts))


def eligible_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _eligible_counts(spark, tables_dir).select(*S.STATS_COLUMNS)


def top_per_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (R.top_per_role(_eligible_counts(spark, tables_dir))
            .select("team_position", F.col("rank").cast("int").alias("rank"), "champion_name",
                    "games_played", "win_rate", "pick_rate", "avg_kda"))


def ranked_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (R.ranked_by_role(_eligible_counts(spark, tables_dir))
            .select("team_position", F.col("rank").cast("int").alias("rank"), "champion_name",
                    "games_played", "wins", "win_rate", "pick_rate", "avg_kda"))


def top_champions_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The report's rows; its document keyed by role is written to ``output``."""
    report = P.top_champions_report(R.top_per_role(_eligible_counts(spark, tables_dir)))
    return P.publish(report, output or new_run_folder(spark, "top_champions"))


def champions_by_role_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The report's rows; its document keyed by role is written to ``output``."""
    report = P.champions_by_role_report(R.ranked_by_role(_eligible_counts(spark, tables_dir)))
    return P.publish(report, output or new_run_folder(spark, "champions_by_role"))


def report_time(run_date: dt.date) -> dt.datetime:
    """When a run's reports are stamped: the report hour of its run date."""
    return dt.datetime(run_date.year, run_date.month, run_date.day, config.REPORT_HOUR_UTC,
                       tzinfo=dt.timezone.utc)


def meta_summary(spark: SparkSession, tables_dir: str,
                 as_of: dt.datetime | None = None, output: str | None = None) -> DataFrame:
    """Run summary over every landed file, also written as one document to
    ``output`` (a fresh folder by default).  ``as_of`` defaults to the report
    time of the latest crawl run recorded in the ladder pages."""
    if as_of is None:
        from lanestat.plans.crawl import latest_run_date
        as_of = report_time(latest_run_date(spark, tables_dir))
    work_dir(spark)
    base = S.count_base(valid_rows(spark, tables_dir)).checkpoint()
    stats = S.counts_of(base)
    summary = P.meta_summary(base, stats, S.current_patch(stats), as_of)
    return P.publish(summary, output or new_run_folder(spark, "meta_summary"))


def champion_role_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.champion_role_share(S.champion_stats(valid_rows(spark, tables_dir)))


def leaderboards_per_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.leaderboards_per_patch(S.champion_stats(valid_rows(spark, tables_dir)))


def patch_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.patch_trend(S.champion_stats(valid_rows(spark, tables_dir)))


def chosen_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid document per match.

    The parsed fields are stored without the bodies, so that choosing the
    copies and reading them parse the files once.
    """
    work_dir(spark)
    return D.chosen_copies(D.valid_documents(documents(spark, tables_dir)).drop("body").checkpoint())


def chosen_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid participant rows of one chosen copy per match."""
    return D.filter_valid(D.flatten_participants(chosen_documents(spark, tables_dir)))


def champion_stats_all_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.champion_stats(chosen_valid_rows(spark, tables_dir))


def player_champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.player_champion_stats(chosen_valid_rows(spark, tables_dir))


def patch_matchup_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each champion against each opponent in its role, every match once."""
    return C.matchups(chosen_documents(spark, tables_dir))


def champion_duo_synergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two champions do as teammates, compared with each one alone."""
    docs = chosen_documents(spark, tables_dir)
    return C.duo_synergy(docs, S.champion_stats(D.filter_valid(D.flatten_participants(docs))))


def champion_pages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """A page for each champion of the latest patch, every match once; each page is
    also written as a JSON document of its own below ``output``."""
    docs = chosen_documents(spark, tables_dir)
    stats = S.champion_stats(D.filter_valid(D.flatten_participants(docs))).checkpoint()
    latest = S.current_patch(stats).first()
    patch = F.lit(latest and latest[0]).cast("string")
    stats = stats.filter(F.col("patch") == patch)
    # Pairs are formed for the matches of that patch alone.
    played = docs.filter(patch_of(F.col("game_version")) == patch).checkpoint()
    pages = C.champion_pages(stats, C.matchups(played), C.duo_synergy(played, stats)).checkpoint()
    (pages.withColumn("page", F.col("champion")).repartition("page").write.partitionBy("page")
     .json(output or new_run_folder(spark, "champion_pages")))
    return pages


def tier_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion statistics by the ladder tier of the players."""
    return L.tier_stats(chosen_valid_rows(spark, tables_dir), read_table(spark, tables_dir, "ladder_entries"))


def player_role_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles of each ladder player per patch, with changes of the main role."""
    return L.role_history(chosen_valid_rows(spark, tables_dir), read_table(spark, tables_dir, "ladder_entries"))


def approx_distinct_players_per_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_players_per_patch(valid_rows(spark, tables_dir))


def approx_patch_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_patch_match_counts(valid_rows(spark, tables_dir))


def approx_kda_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_kda_quantiles(valid_rows(spark, tables_dir))


def latest_run_dir(files: DataFrame) -> str:
    """Name of the newest run folder: the greatest run-date-shaped name in
    text order.  Only this one value reaches the driver."""
    row = files.filter(is_run_dir(F.col("run_dir"))).agg(F.max("run_dir")).first()
    if row is None or row[0] is None:
        raise NoRunFolder("no run folder of shape yyyy-mm-dd in the raw zone")
    return row[0]


def latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the newest run folder, bodies unchanged."""
    files = read_table(spark, tables_dir, "match_files")
    run_dir = latest_run_dir(files)
    return files.filter(F.col("run_dir") == F.lit(run_dir)).select("run_dir", "file_name", "body")


def champion_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-patch champion ratings fitted on every landed match, each once."""
    from lanestat.operators.models import champion_strength_ratings as fit
    return fit(chosen_valid_rows(spark, tables_dir))


def win_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side win probabilities from compositions, with a held-out part."""
    from lanestat.operators.models import win_prediction_model as fit
    return fit(chosen_valid_rows(spark, tables_dir))


def participant_store_refresh(spark: SparkSession, tables_dir: str, refreshed_at: str = LAST_REFRESH,
                              location: str | None = None) -> DataFrame:
    """Bring the stored documents up to date; returns what happened to each run.

    The store at ``location`` is first brought to the state of ``refreshed_at``,
    which takes no work if it is there already.
    """
    store = DocumentStore(spark, location or new_run_folder(spark, "documents"))
    files = read_table(spark, tables_dir, "match_files")
    since = dt.datetime.fromisoformat(refreshed_at)
    store.refresh(files, since)
    store.refresh(files)
    return store.changes(since)


def unique_counts_over_runs(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Distinct matches and players over every range of runs, from one summary for
    each run folder."""
    store = DocumentStore(spark, location or new_run_folder(spark, "documents"))
    store.refresh(read_table(spark, tables_dir, "match_files"))
    store.summarise()
    return S.unique_counts_over_runs(store.summaries())
