"""Parsed match documents, stored by run folder.

Parsing is the dearest step of every report.  The store keeps what
:func:`lanestat.sources.documents.parse_match_files` gives, without the texts, so
that every operator over parsed documents can read it instead.

Each refresh adds a folder with the files that arrived since the one before, and in
it one for each run.  Nothing stored is touched again.  A report on one run reads
that run's folders alone, and a refresh that is repeated after a crash replaces its
own folder.  Landed files are taken to stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanestat.config import MIN_GAME_DURATION_S
from lanestat.functions.expressions import is_run_dir
from lanestat.session import path_exists
from lanestat.sources.documents import parse_match_files

_PARTICIPANT = ("puuid: string, summoner_id: string, champion_present: boolean, champion_name: string, team_position: string, "
                "team_id: bigint, win: boolean, kills: bigint, deaths: bigint, assists: bigint")
DOCUMENT_SCHEMA = ("file_name string, size_bytes bigint, modified_at timestamp, parse_ok boolean, match_id string, "
                   "game_duration bigint, game_version string, game_start_ms bigint, n_participants int, "
                   f"participants array<struct<{_PARTICIPANT}>>, teams array<struct<team_id: bigint, win: boolean>>, "
                   "reason string, refresh bigint, run_dir string")
SUMMARY_SCHEMA = "run_dir string, matches binary, players binary, refresh bigint"
# Sketches of 2^16 registers: a standard error of 0.4%.
SKETCH_SIZE = 16

_VALID = (f"CASE WHEN reason IS NULL AND game_duration >= {MIN_GAME_DURATION_S} "
          "THEN filter(participants, p -> p.team_position <> '') ELSE array() END")
_PARSED = "CASE WHEN reason IS NULL THEN n_participants ELSE 0 END"


class DocumentStore:
    """Parsed documents and their summaries below ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.location}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def documents(self, run_dir: str | None = None) -> DataFrame:
        """Parsed documents of all runs or of one; ``refresh`` tells when each came in."""
        found = self._read("documents", DOCUMENT_SCHEMA)
        return found if run_dir is None else found.filter(F.col("run_dir") == F.lit(run_dir))

    def refresh(self, files: DataFrame, until: dt.datetime | None = None) -> dict[str, int]:
        """Bring in the files that were modified after the last refresh, up to
        ``until`` (by default the newest one).

        Returns the counts of what came in, taken while it was written: ``files``,
        ``malformed_files``, ``rows_parsed`` and ``rows_filtered`` (participants, and
        those of them that don't count for statistics).
        """
        counts = dict.fromkeys(("files", "malformed_files", "rows_parsed", "rows_filtered"), 0)
        last = self.documents().agg(F.max("refresh")).first()[0]
        if last is not None:
            files = files.filter(F.col("modified_at") > F.timestamp_micros(F.lit(last)))
        newest = int(until.timestamp() * 1_000_000) if until else files.agg(F.unix_micros(F.max("modified_at"))).first()[0]
        if newest is None or (last is not None and newest <= last):
            return counts
        files = files.filter(F.col("modified_at") <= F.timestamp_micros(F.lit(newest)))
        seen = Observation()
        # No shuffle before the write: its tasks count each file once, even when some are repeated.
        parsed = parse_match_files(files).drop("body").observe(
            seen, F.count(F.lit(1)).alias("files"), F.count_if(F.col("reason").isNotNull()).alias("malformed_files"),
            F.sum(F.expr(_PARSED)).alias("rows_parsed"), F.sum(F.expr(f"{_PARSED} - size({_VALID})")).alias("rows_filtered"))
        parsed.write.mode("overwrite").partitionBy("run_dir").parquet(f"{self.location}/documents/refresh={newest}")
        return {name: seen.get[name] or 0 for name in counts}

    def changes(self, since: dt.datetime) -> DataFrame:
        """What refreshes after ``since`` did to each run: 'added', 'updated' or 'kept'."""
        is_new = F.col("refresh") > F.lit(int(since.timestamp() * 1_000_000))
        return (self.documents().groupBy("run_dir")
                .agg(F.count(F.lit(1)).alias("files"), F.count_if(is_new).alias("new_files"),
                     F.sum(F.when(is_new, 0).otherwise(F.expr(_PARSED))).cast("long").alias("rows_before"),
                     F.sum(F.expr(_PARSED)).cast("long").alias("rows_after"))
                .select("run_dir", F.when(F.col("new_files") == 0, "kept").when(F.col("new_files") == F.col("files"), "added")
                        .otherwise("updated").alias("action"), "files", "new_files", "rows_before", "rows_after"))

    def summarise(self) -> None:
        """Store sketches of the matches and players of each run, for refreshes
        that have none yet."""
        done = self._read("summaries", SUMMARY_SCHEMA).agg(F.max("refresh")).first()[0]
        new = self.documents().filter(is_run_dir(F.col("run_dir")))
        if done is not None:
            new = new.filter(F.col("refresh") > done)
        last = new.agg(F.max("refresh")).first()[0]
        if last is None:
            return
        played = new.select("run_dir", "match_id", F.expr(_VALID).alias("played"))
        ids = played.select("run_dir", F.when(F.size("played") > 0, F.col("match_id")).alias("match_id"),
                            F.explode_outer("played.puuid").alias("puuid"))
        (ids.groupBy("run_dir").agg(F.hll_sketch_agg("match_id", SKETCH_SIZE).alias("matches"),
                                    F.hll_sketch_agg(F.when(F.col("puuid") != "", F.col("puuid")), SKETCH_SIZE).alias("players"))
         .write.mode("overwrite").parquet(f"{self.location}/summaries/refresh={last}"))

    def summaries(self) -> DataFrame:
        """One pair of sketches for each run folder of date shape."""
        return (self._read("summaries", SUMMARY_SCHEMA).groupBy("run_dir")
                .agg(F.hll_union_agg("matches").alias("matches"), F.hll_union_agg("players").alias("players")))
