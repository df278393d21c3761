"""Land newly listed matches while listings stream in, each match once.

Every micro-batch keeps the listings that count, drops the matches that the ledger
has, stores the payloads of the others and adds those to the ledger.  A match
without a payload stays out of the ledger, so a later listing brings it up again.

What a micro-batch writes is named by its number and depends only on earlier ones.
A batch that runs again after a restart replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanestat.config import LOOKBACK_DAYS, RANKED_SOLO_QUEUE
from lanestat.functions.expressions import is_run_dir
from lanestat.operators.discovery import match_id_of_file
from lanestat.streaming.ledger import START, LedgerTable

LISTED_SCHEMA = "match_id string, first_listed timestamp, is_new boolean, batch long"
PAYLOAD_SCHEMA = "match_id string, run_dir string, body string, batch long"


def counting_listings(history: DataFrame, queue: int = RANKED_SOLO_QUEUE, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Listings of one queue whose game began in the ``days`` before the listing."""
    age = F.col("listed_at") - F.col("game_start")
    return history.filter((F.col("queue_id") == F.lit(queue)) & age.between(F.expr("interval '0' day"), F.expr(f"interval '{days}' day")))


def first_payloads(files: DataFrame, ids: DataFrame) -> DataFrame:
    """``match_id, run_dir, body`` of each match's earliest non-empty file in a run folder."""
    wanted = (files.filter(is_run_dir(F.col("run_dir")) & (F.col("size_bytes") > 0) & F.col("file_name").endswith(".json"))
              .withColumn("match_id", match_id_of_file(F.col("file_name")))
              .join(ids.select("match_id"), "match_id", "left_semi"))
    return (wanted.groupBy("match_id")
            .agg(F.min_by(F.struct("run_dir", "body"), F.struct("modified_at", "run_dir")).alias("file"))
            .select("match_id", "file.run_dir", "file.body"))


class ContinuousIngest:
    """A running crawl below ``location``: listings seen, payloads and ledger."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.ledger = LedgerTable(spark, f"{self.location}/ledger")

    def begin(self, known: DataFrame) -> None:
        """Take over an earlier ledger (``match_id``), unless there is one already."""
        if self.ledger.is_empty():
            self.ledger.put(known.select("match_id").distinct(), START)

    def land(self, listings: DataFrame, files: DataFrame, batch: int) -> None:
        """Process one batch of listings."""
        listed = counting_listings(listings).groupBy("match_id").agg(F.min("listed_at").alias("first_listed"))
        known = listed.join(self.ledger.before(batch), "match_id", "left")
        (known.filter(F.col("batch").isNull() | (F.col("batch") != F.lit(START)))
         .select("match_id", "first_listed", F.col("batch").isNull().alias("is_new"))
         .write.mode("overwrite").parquet(f"{self.location}/listed/batch={batch}"))
        new = self._read("listed", LISTED_SCHEMA).filter((F.col("batch") == batch) & F.col("is_new"))
        first_payloads(files, new).write.mode("overwrite").parquet(f"{self.location}/payloads/batch={batch}")
        self.ledger.put(self.payloads().filter(F.col("batch") == batch), batch)

    def start(self, listings: DataFrame, files: DataFrame, available_now: bool = True):
        """Process a stream of listings; progress lies beside the data."""
        writer = (listings.writeStream.option("checkpointLocation", f"{self.location}/progress")
                  .foreachBatch(lambda rows, batch: self.land(rows, files, batch)))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def payloads(self) -> DataFrame:
        """All landed payloads: ``match_id, run_dir, body, batch``."""
        return self._read("payloads", PAYLOAD_SCHEMA)

    def outcome(self) -> DataFrame:
        """Every listed match that was new: when it was listed first, and whether
        and from which folder it landed."""
        listed = self._read("listed", LISTED_SCHEMA).groupBy("match_id").agg(F.min("first_listed").alias("first_listed"))
        return (listed.join(self.payloads().select("match_id", "run_dir"), "match_id", "left")
                .select("match_id", "first_listed", F.col("run_dir").isNotNull().alias("landed"), "run_dir"))
