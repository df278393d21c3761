"""The processed-match ledger as a bucketed table.

The ledger holds every match ID ever landed, so it outgrows what any one run
brings.  Its files are dealt to buckets by match ID once, when they are written.
A join on ``match_id`` then moves the run's few IDs to the buckets and leaves the
ledger where it lies.

Each batch of IDs is a partition of its own: writing a batch again replaces it, so
a retry after a crash changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanestat.session import path_exists

# Fixed for good: files of one table must agree on it.
BUCKETS = 64
# The batch that holds what was known before the first one.
START = -1


class LedgerTable:
    """Match IDs below ``location``, each with the batch that added it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        # Sessions without a lasting catalog register the folder anew.
        self.name = "match_ledger_" + hashlib.sha256(self.location.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (match_id STRING, batch BIGINT) USING parquet "
                  f"PARTITIONED BY (batch) CLUSTERED BY (match_id) SORTED BY (match_id) INTO {BUCKETS} BUCKETS "
                  f"LOCATION '{self.location}'")
        if path_exists(spark, self.location):
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def before(self, batch: int) -> DataFrame:
        """``match_id, batch`` of all IDs that earlier batches added."""
        return self.spark.table(self.name).filter(F.col("batch") < F.lit(batch))

    def is_empty(self) -> bool:
        return self.spark.table(self.name).isEmpty()

    def put(self, ids: DataFrame, batch: int) -> None:
        """Make ``ids`` the content of ``batch``; none of them may stand in another."""
        view = f"{self.name}_new"
        # One task for each bucket, so that a bucket gets one file.
        ids.select("match_id").repartition(BUCKETS, "match_id").createOrReplaceTempView(view)
        ids.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch = {batch}) SELECT match_id FROM {view}")
        ids.sparkSession.catalog.dropTempView(view)
