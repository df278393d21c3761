"""The deduplicated match table, merged from batches on read.

Each batch of loads is a folder of its own, named by the batch.  Writing a
batch again replaces that folder, so a replay after a restart changes nothing,
and a batch costs what it holds, not what the table holds.  Readers fold all
batches with a maximum and a count, which don't depend on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanestat.operators.warehouse import current_loads

LOADS_SCHEMA = "match_id string, info string, loaded_at timestamp"


class MatchTable:
    """Warehouse loads at ``location``, read as one current row per match."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def loads(self) -> DataFrame:
        """All loads merged so far."""
        if not self._exists():
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return (self.spark.read.schema(f"{LOADS_SCHEMA}, batch string").parquet(self.location)
                .select("match_id", "info", "loaded_at"))

    def read(self) -> DataFrame:
        """One current row per match with the number of its loads."""
        return current_loads(self.loads()).withColumn("loads", F.col("loads").cast("long"))

    def merge(self, loads: DataFrame, batch_id: str) -> None:
        """Write raw loads (``match_id, info, loaded_at``) as the given batch."""
        (loads.filter(F.col("match_id").isNotNull()).select("match_id", "info", "loaded_at")
         .write.mode("overwrite").parquet(f"{self.location}/batch={batch_id}"))

    def merge_new(self, loads: DataFrame) -> None:
        """Merge those of the loads that the table lacks, as one batch.

        The batch is named by what it holds, so a retry replaces its own one.
        """
        key = lambda df: df.withColumn("_key", F.struct("match_id", "loaded_at", F.sha2("info", 256)))
        # A null in a key field is written out, so that equal keys compare equal.
        text = F.to_json("_key", {"ignoreNullFields": "false"})
        known = key(self.loads()).select(text.alias("_text")).distinct()
        new = (key(loads.filter(F.col("match_id").isNotNull())).withColumn("_text", text)
               .join(known, "_text", "left_anti"))
        n, name = new.agg(F.count("*"), F.bit_xor(F.xxhash64("_text")).alias("x")).first()
        if n:
            self.merge(new, f"{n}-{name & (1 << 64) - 1:016x}")
