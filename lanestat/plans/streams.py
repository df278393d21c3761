"""Streaming queries over a folder of landed tables.

Each function streams a landed table's Parquet files, runs the job until the available input is processed, and
returns the job's output table.  Output and checkpoints live in a fresh
folder below the work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanestat.plans.crawl import load_ledger
from lanestat.session import new_run_folder
from lanestat.sources.tables import read_table, table_path
from lanestat.streaming import jobs as J
from lanestat.streaming.ingest import ContinuousIngest
from lanestat.streaming.merge import MatchTable

# When the ledger was written from which continuous landing goes on.
INGEST_START = "2026-07-20T06:00:00Z"


def stream_source(tables_dir: str, name: str) -> str:
    """Source path of a landed table for the file stream source, which needs
    a directory or a glob: the bracket form matches the table's own path,
    whether it is one Parquet file or a folder of them."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.read_table_stream(spark, stream_source(tables_dir, "match_files"), "match_files")


def stream_flatten_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_flatten_participants")
    J.await_all(J.flatten_to_table(_files(spark, tables_dir), f"{run}/out", f"{run}/chk"))
    from lanestat.operators.documents import PARTICIPANT_COLUMNS
    return spark.read.parquet(f"{run}/out").select(*PARTICIPANT_COLUMNS)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_quarantine")
    J.await_all(J.quarantine_to_table(_files(spark, tables_dir), f"{run}/out", f"{run}/chk"))
    return spark.read.schema("run_dir string, file_name string, reason string").parquet(
        f"{run}/out")


def stream_dedupe_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_dedupe_landing")
    J.await_all(J.dedupe_landing_to_table(_files(spark, tables_dir), f"{run}/out", f"{run}/chk"))
    return J.read_first_copies(spark, f"{run}/out").drop("batch")


def stream_champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_champion_stats")
    J.await_all(J.champion_stats_streams(_files(spark, tables_dir), f"{run}/out", f"{run}/chk"))
    return J.read_champion_stats(spark, f"{run}/out")


def stream_daily_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_daily_match_counts")
    J.await_all(J.daily_match_count_streams(_files(spark, tables_dir), f"{run}/out",
                                            f"{run}/chk"))
    return J.read_daily_match_counts(spark, f"{run}/out")


def stream_warehouse_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_warehouse_merge")
    loads = J.read_table_stream(spark, stream_source(tables_dir, "raw_matches"), "raw_matches")
    J.await_all(J.warehouse_merge_stream(loads, f"{run}/table", f"{run}/chk"))
    return MatchTable(spark, f"{run}/table").read()


def continuous_ingest(spark: SparkSession, tables_dir: str, ledger_as_of: str = INGEST_START) -> DataFrame:
    """Land the matches of streamed listings, beginning with the crawler's ledger
    as it stood at ``ledger_as_of``."""
    ingest = ContinuousIngest(spark, new_run_folder(spark, "continuous_ingest"))
    ingest.begin(load_ledger(spark, tables_dir, ledger_as_of))
    listings = J.read_table_stream(spark, stream_source(tables_dir, "match_history"), "match_history")
    J.await_all(ingest.start(listings, read_table(spark, tables_dir, "match_files")))
    return ingest.outcome()
