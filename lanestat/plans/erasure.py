"""Erasing a player from a whole folder of landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanestat.operators import erasure as E
from lanestat.plans.crawl import player_identity_groups
from lanestat.session import new_run_folder
from lanestat.sources.tables import TABLE_SCHEMAS, read_table, table_path


class IdsLeft(RuntimeError):
    """An id of the erased player still stands in a cleaned table."""


def erase_player(spark: SparkSession, tables_dir: str, summoner_name: str = "velvetcomet",
                 output: str | None = None) -> DataFrame:
    """Write a copy of all landed tables without the player; returns what changed in each.

    The player is whoever bore ``summoner_name`` on the ladder, under all ids that
    belong to the same player.  The copy in ``output`` (a fresh folder by default) has
    the layout of ``tables_dir``, so it can take its place.  It is searched for the
    ids once more before the counts are returned.
    """
    output = output or new_run_folder(spark, "erased")
    ids = E.player_ids(read_table(spark, tables_dir, "ladder_entries"), player_identity_groups(spark, tables_dir),
                       summoner_name)
    counts = []
    for name in TABLE_SCHEMAS:
        seen = Observation()
        # No shuffle before the write: its tasks count each row once, even when some are repeated.
        (E.erase(read_table(spark, tables_dir, name), name, ids, summoner_name)
         .observe(seen, F.count(F.lit(1)).alias("rows_before"), F.count_if("_removed").alias("removed"),
                  F.count_if("_redacted").alias("redacted"))
         .filter(~F.col("_removed")).drop("_removed", "_redacted")
         .write.parquet(table_path(output, name)))
        counts.append((name, *(seen.get[c] or 0 for c in ("rows_before", "removed", "redacted"))))
    left = tables_with_ids(spark, output, ids)
    if left:
        raise IdsLeft(f"ids of the player are left in {', '.join(left)}")
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, removed bigint, redacted bigint")


def tables_with_ids(spark: SparkSession, tables_dir: str, ids: list[str]) -> list[str]:
    """Names of the tables in which one of ``ids`` stands in any text column."""
    found = []
    for name in TABLE_SCHEMAS:
        table = read_table(spark, tables_dir, name)
        texts = [E.holds_id(F.col(c), ids) for c, kind in table.dtypes if kind == "string"]
        found.append(table.filter(reduce(lambda a, b: a | b, texts)).select(F.lit(name).alias("table_name")))
    return sorted(row[0] for row in reduce(DataFrame.union, found).distinct().collect())
