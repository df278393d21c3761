"""Structured Streaming jobs over landed match files and warehouse loads.

Every job reads a stream whose rows have the shape of the landed tables
(``match_files`` or ``raw_matches``), keeps its progress in a checkpoint
folder and writes to a sink that is exactly-once under restarts:

* the file sink for append-only outputs (its metadata log commits each
  micro-batch once);
* ``foreachBatch`` writing complete aggregates as versions keyed by the
  batch id, replaced when a batch is replayed;
* a match table with a folder per batch for upserts (:mod:`lanestat.streaming.merge`).

There is no watermark anywhere: late files count in full, so state grows
with the number of distinct matches, which the state store spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanestat.operators import documents as D
from lanestat.sources.documents import parse_match_files
from lanestat.sources.tables import TABLE_SCHEMAS
from lanestat.streaming.merge import MatchTable

# Late files count however old they are; the file source would otherwise skip
# those a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_table_stream(spark: SparkSession, path: str, table: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed table as they appear, all that are
    there in one micro-batch unless ``files_per_trigger`` bounds it."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def flatten_to_table(files: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True):
    """Append participant rows of valid files to a Parquet table."""
    rows = D.flatten_participants(parse_match_files(files)).select(*D.PARTICIPANT_COLUMNS)
    return _run(rows.writeStream.format("parquet").outputMode("append"), checkpoint,
                available_now).start(output)


def quarantine_to_table(files: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True):
    """Append each malformed file with its reason to a Parquet table."""
    rows = D.quarantine_malformed(parse_match_files(files))
    return _run(rows.writeStream.format("parquet").outputMode("append"), checkpoint,
                available_now).start(output)


FIRST_COPY_SCHEMA = "match_id string, run_dir string, file_name string, modified_at timestamp"


def dedupe_landing_to_table(files: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True):
    """Append the first valid copy of each match.

    Each micro-batch picks its own first copies with one aggregation and drops
    the matches that earlier batches emitted.  Its folder is named by the
    batch, so a replay replaces it.
    """
    spark = files.sparkSession
    valid = (D.valid_documents(parse_match_files(files))
             .select("match_id", "run_dir", "file_name", "modified_at"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("match_id").agg(F.min(F.struct("modified_at", "run_dir", "file_name")).alias("k"))
        before = (read_first_copies(spark, output).where(F.col("batch") < batch_id)
                  if batch_id else spark.createDataFrame([], FIRST_COPY_SCHEMA))
        (first.join(before.select("match_id"), "match_id", "left_anti")
         .select("match_id", "k.run_dir", "k.file_name", "k.modified_at")
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    return _run(valid.writeStream.foreachBatch(emit), checkpoint, available_now).start()


def read_first_copies(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"{FIRST_COPY_SCHEMA}, batch long").parquet(output)


def _versioned_sink(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/v{batch_id:012d}")
    return write


def read_latest_version(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Newest complete version written by a versioned sink."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)
                   if s.getPath().getName().startswith("v")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/{names[-1]}")


GROUP_COUNTS_SCHEMA = ("champion_name string, team_position string, patch string, "
                       "games_played bigint, wins bigint, kills bigint, deaths bigint, "
                       "assists bigint")
PATCH_MATCHES_SCHEMA = "patch string, patch_matches bigint"


def champion_stats_streams(files: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True):
    """Two stateful queries keep the statistics current: additive group
    counts, and distinct matches per patch (deduplicated state).  Both
    write complete results per micro-batch; the statistics are their join
    (:func:`read_champion_stats`)."""
    valid = D.filter_valid(D.flatten_participants(parse_match_files(files)))
    groups = (valid.filter(F.col("champion_name").isNotNull())
              .groupBy("champion_name", "team_position", "patch")
              .agg(F.count(F.lit(1)).alias("games_played"),
                   F.count_if(F.col("win")).alias("wins"),
                   F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths"),
                   F.sum("assists").alias("assists")))
    matches = (valid.select("patch", "match_id").dropDuplicates(["patch", "match_id"])
               .groupBy("patch").agg(F.count(F.lit(1)).alias("patch_matches")))
    q1 = _run(groups.writeStream.outputMode("complete")
              .foreachBatch(_versioned_sink(f"{output}/groups")),
              f"{checkpoint}/groups", available_now).start()
    q2 = _run(matches.writeStream.outputMode("complete")
              .foreachBatch(_versioned_sink(f"{output}/patches")),
              f"{checkpoint}/patches", available_now).start()
    return [q1, q2]


def read_champion_stats(spark: SparkSession, output: str) -> DataFrame:
    from lanestat.functions.expressions import kda
    groups = read_latest_version(spark, f"{output}/groups", GROUP_COUNTS_SCHEMA)
    patches = read_latest_version(spark, f"{output}/patches", PATCH_MATCHES_SCHEMA)
    return (groups.join(patches, "patch", "left")
            .select("champion_name", "team_position", "patch", "games_played", "wins",
                    (F.col("wins") / F.col("games_played")).alias("win_rate"),
                    (F.col("games_played") / F.col("patch_matches")).alias("pick_rate"),
                    kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("avg_kda")))


DAILY_GAMES_SCHEMA = "day date, patch string, games bigint"
DAILY_MATCHES_SCHEMA = "day date, patch string, matches bigint"


def daily_match_count_streams(files: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True):
    """Valid matches and games per day of play (UTC date of the game start)
    and patch, kept current while files stream in; late files count."""
    valid = (D.filter_valid(D.flatten_participants(parse_match_files(files)))
             .filter(F.col("game_start_ms").isNotNull())
             .withColumn("day", F.date_from_unix_date(
                 F.floor(F.col("game_start_ms") / F.lit(86_400_000)).cast("int"))))
    games = valid.groupBy("day", "patch").agg(F.count(F.lit(1)).alias("games"))
    matches = (valid.select("day", "patch", "match_id")
               .dropDuplicates(["day", "patch", "match_id"])
               .groupBy("day", "patch").agg(F.count(F.lit(1)).alias("matches")))
    q1 = _run(games.writeStream.outputMode("complete")
              .foreachBatch(_versioned_sink(f"{output}/games")),
              f"{checkpoint}/games", available_now).start()
    q2 = _run(matches.writeStream.outputMode("complete")
              .foreachBatch(_versioned_sink(f"{output}/matches")),
              f"{checkpoint}/matches", available_now).start()
    return [q1, q2]


def read_daily_match_counts(spark: SparkSession, output: str) -> DataFrame:
    games = read_latest_version(spark, f"{output}/games", DAILY_GAMES_SCHEMA)
    matches = read_latest_version(spark, f"{output}/matches", DAILY_MATCHES_SCHEMA)
    return matches.join(games, ["day", "patch"]).select("day", "patch", "matches", "games")


def warehouse_merge_stream(loads: DataFrame, table_location: str, checkpoint: str,
                           available_now: bool = True):
    """Merge each micro-batch of warehouse loads into the keyed match table.

    The micro-batch id is the merge's batch id, so a batch replayed after a
    restart replaces itself.
    """
    spark = loads.sparkSession
    table = MatchTable(spark, table_location)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id=f"stream-{batch_id}")

    return _run(loads.writeStream.foreachBatch(merge), checkpoint, available_now).start()


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()

