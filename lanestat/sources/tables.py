"""Landed tables of the crawl, read with declared schemas.

Each table is a Parquet dataset below one folder; ``read_table`` names
the declared schema so that nothing is inferred and every column keeps
its type whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    # Raw zone listing: one row per landed file.
    "match_files": ("run_dir string, file_name string, body string, "
                    "size_bytes bigint, modified_at timestamp"),
    # Warehouse raw table: one row per load of a match document.
    "raw_matches": "match_id string, info string, loaded_at timestamp",
    # Match-id listings: one row per player and match listed.
    "match_history": ("puuid string, match_id string, queue_id int, "
                      "game_start timestamp, listed_at timestamp"),
    # Ladder pages: one row per entry.
    "ladder_entries": ("entry_seq bigint, run_date date, request_tier string, page int, "
                       "summoner_id string, puuid string, summoner_name string, "
                       "league_points bigint, tier string, rank string, wins bigint, "
                       "losses bigint, fetched_at timestamp"),
    # Identity lookups: one row per request.
    "summoner_lookups": ("lookup_id bigint, summoner_id string, status int, puuid string, "
                         "summoner_level bigint, fetched_at timestamp"),
    # Request log: one row per request.
    "api_requests": ("request_id bigint, run_date date, endpoint string, target string, "
                     "status int, attempts int, requested_at timestamp"),
    # Crawler state snapshots: one row per written file version.
    "state_files": "path string, written_at timestamp, body string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
