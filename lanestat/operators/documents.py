"""Operators over parsed raw-zone documents (one row per landed file).

Input of every function here is the output of
:func:`lanestat.sources.documents.parse_match_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanestat.config import MALFORMED_LIMIT, MIN_GAME_DURATION_S
from lanestat.functions.expressions import is_run_dir, patch_major, patch_minor, patch_of


def scan_match_files(docs: DataFrame) -> DataFrame:
    """Every landed file as one typed document row; unparseable files stay."""
    return docs.select("run_dir", "file_name", "parse_ok", "match_id", "game_duration",
                       "game_version", "n_participants")


def quarantine_malformed(docs: DataFrame) -> DataFrame:
    """Malformed files with the first reason that applies."""
    return docs.filter(F.col("reason").isNotNull()).select("run_dir", "file_name", "reason")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass every check."""
    return docs.filter(F.col("reason").isNull())


def malformed_gate(docs: DataFrame, limit: float = MALFORMED_LIMIT) -> DataFrame:
    """Per run folder: files, malformed files and whether the batch may go on.

    A batch passes when malformed <= limit * files; with the default limit
    exactly 10% passes.  The comparison is done on integers.
    """
    num, den = _limit_fraction(limit)
    return (docs.groupBy("run_dir")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("reason").isNotNull()).alias("malformed"))
            .withColumn("passed", F.col("malformed") * F.lit(den) <= F.col("files") * F.lit(num))
            .select("run_dir", "files", "malformed", "passed"))


def _limit_fraction(limit: float) -> tuple[int, int]:
    from fractions import Fraction
    frac = Fraction(str(limit)).limit_denominator(10_000)
    return frac.numerator, frac.denominator


def quarantine_summary(docs: DataFrame) -> DataFrame:
    """Malformed files per folder and reason, with their share of the folder."""
    # Both sides are one row per folder (and reason), so the join is small.
    per_folder = docs.groupBy("run_dir").agg(F.count(F.lit(1)).alias("folder_files"))
    return (docs.filter(F.col("reason").isNotNull())
            .groupBy("run_dir", "reason").agg(F.count(F.lit(1)).alias("files"))
            .join(per_folder, "run_dir")
            .select("run_dir", "reason", "files",
                    (F.col("files") / F.col("folder_files")).alias("share")))


def flatten_participants(docs: DataFrame) -> DataFrame:
    """One typed row per participant of every valid document.

    A document landed in two files yields its rows twice; absent or null
    roles become ''.
    """
    return (valid_documents(docs)
            .select("run_dir", "file_name", "match_id", "game_duration", "game_version",
                    "game_start_ms", F.posexplode("participants").alias("participant_index", "p"))
            .select("run_dir", "file_name",
                    F.col("participant_index").cast("int").alias("participant_index"),
                    "match_id",
                    F.col("p.champion_name").alias("champion_name"),
                    F.col("p.team_position").alias("team_position"),
                    F.col("p.win").alias("win"),
                    F.col("p.kills").alias("kills"),
                    F.col("p.deaths").alias("deaths"),
                    F.col("p.assists").alias("assists"),
                    "game_duration",
                    patch_of(F.col("game_version")).alias("patch"),
                    F.col("p.puuid").alias("puuid"),
                    F.col("p.team_id").alias("team_id"),
                    "game_start_ms", F.col("p.summoner_id").alias("summoner_id")))


PARTICIPANT_COLUMNS = ["run_dir", "file_name", "participant_index", "match_id", "champion_name",
                       "team_position", "win", "kills", "deaths", "assists", "game_duration",
                       "patch"]


def filter_valid(participants: DataFrame, min_duration_s: int = MIN_GAME_DURATION_S) -> DataFrame:
    """Rows that count for statistics: long enough games with a role."""
    return participants.filter((F.col("game_duration") >= F.lit(min_duration_s))
                               & (F.col("team_position") != F.lit("")))


def derive_patch(docs: DataFrame) -> DataFrame:
    """Game version reduced to major.minor, with integer parts for ordering."""
    patch = patch_of(F.col("game_version"))
    return (valid_documents(docs)
            .select("run_dir", "file_name", "match_id", "game_version", patch.alias("patch"))
            .withColumn("major", patch_major(F.col("patch")))
            .withColumn("minor", patch_minor(F.col("patch"))))


def team_consistency_check(docs: DataFrame) -> DataFrame:
    """Per valid document: players per team, winning teams, and agreement of
    participant results with team results."""
    agree = F.expr("""forall(participants, p ->
        coalesce(get(filter(teams, t -> t.team_id = p.team_id), 0).win = p.win, false))""")
    return (valid_documents(docs)
            .select("run_dir", "file_name", "match_id",
                    F.expr("size(filter(participants, p -> p.team_id = 100))").cast("int")
                    .alias("players_100"),
                    F.expr("size(filter(participants, p -> p.team_id = 200))").cast("int")
                    .alias("players_200"),
                    F.expr("size(filter(coalesce(teams, array()), t -> t.win = true))")
                    .cast("int").alias("winners"),
                    F.coalesce(agree, F.lit(False)).alias("agree"))
            .withColumn("ok", (F.col("players_100") == 5) & (F.col("players_200") == 5)
                        & (F.col("winners") == 1) & F.col("agree")))


def dedupe_match_documents(docs: DataFrame) -> DataFrame:
    """One valid copy per match: greatest modified_at, then run_dir, then
    file_name; ``copies`` counts its valid files.

    A single aggregation with ``max_by`` over a struct key: partial
    aggregation runs before the shuffle, so a match landed many times
    never gathers its copies in one task.
    """
    key = F.struct("modified_at", "run_dir", "file_name")
    return (valid_documents(docs)
            .groupBy("match_id")
            .agg(F.max(key).alias("k"), F.count(F.lit(1)).alias("copies"))
            .select("match_id", F.col("k.run_dir").alias("run_dir"),
                    F.col("k.file_name").alias("file_name"),
                    F.col("k.modified_at").alias("modified_at"), "copies"))


def chosen_copies(docs: DataFrame) -> DataFrame:
    """The valid documents chosen by :func:`dedupe_match_documents`."""
    chosen = dedupe_match_documents(docs).select("run_dir", "file_name")
    return valid_documents(docs).join(chosen, ["run_dir", "file_name"], "left_semi")


def duplicate_landings(docs: DataFrame) -> DataFrame:
    """Matches whose valid document lies in two or more files.

    Bodies are compared through a SHA-256 digest, so the aggregation
    carries 64 characters per copy instead of whole documents.
    """
    return (valid_documents(docs)
            .groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_set("run_dir")).alias("run_dirs"),
                 F.count_distinct(F.sha2(F.col("body"), 256)).alias("_bodies"))
            .filter(F.col("copies") >= 2)
            .select("match_id", "copies", "run_dirs", (F.col("_bodies") == 1).alias("same_body")))


def raw_zone_inventory(docs: DataFrame, limit: float = MALFORMED_LIMIT) -> DataFrame:
    """Per-folder health: files, bytes, empty and malformed files, gate,
    folder shape and modification time range."""
    num, den = _limit_fraction(limit)
    return (docs.groupBy("run_dir")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size_bytes").cast("long").alias("bytes"),
                 F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
                 F.count_if(F.col("reason").isNotNull()).alias("malformed"),
                 F.min("modified_at").alias("first_modified"),
                 F.max("modified_at").alias("last_modified"))
            .select("run_dir", "files", "bytes", "empty_files", "malformed",
                    (F.col("malformed") * F.lit(den) <= F.col("files") * F.lit(num)).alias("passed"),
                    is_run_dir(F.col("run_dir")).alias("date_shaped"),
                    "first_modified", "last_modified"))
