"""Crawl bookkeeping as relational operators over landed responses.

A crawl run reads the ladder, resolves player identities through an
identity cache and lookups, lists each player's recent ranked matches,
drops those already processed (the ledger) and lands the rest.  Here every
step is a join, aggregation or window over the landed tables, so the work
scales with the tables instead of passing through one process.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanestat.config import LOOKBACK_DAYS, MATCHES_PER_PLAYER, MIN_GAME_DURATION_S, RANKED_SOLO_QUEUE, TIERS
from lanestat.functions.expressions import is_run_dir

# Parts into which a player's listings are dealt before ranking.
PLAYER_PARTS = 64


def ts_lit(ts: dt.datetime) -> Column:
    """A timestamp literal for an absolute instant, independent of the
    session time zone."""
    micros = int(ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date()


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


# ---------------------------------------------------------------- state files

def latest_snapshots(state: DataFrame, suffix: str, as_of: dt.datetime | None) -> DataFrame:
    """Per state file path, its newest written version at or before ``as_of``.

    One small aggregation per file path: each shard keeps a bounded ledger
    or cache, and the number of shards grows with the data, not a single
    file.
    """
    rows = state.filter(F.col("path").endswith(suffix))
    if as_of is not None:
        rows = rows.filter(F.col("written_at") <= ts_lit(as_of))
    return (rows.groupBy("path")
            .agg(F.max_by("body", "written_at").alias("body"),
                 F.max("written_at").alias("written_at")))


def ledger_ids(snapshots: DataFrame) -> DataFrame:
    """Match IDs of ledger bodies: a JSON array, or a legacy JSON object
    whose keys are the IDs (values ignored)."""
    ids = F.coalesce(F.from_json("body", "array<string>"), F.json_object_keys("body"))
    return snapshots.select(F.explode(ids).alias("match_id"))


def load_ledger(state: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Processed match IDs over the newest snapshot of every ledger file."""
    snaps = latest_snapshots(state, "/processed_matches.json", as_of)
    return ledger_ids(snaps).filter(F.col("match_id").isNotNull()).distinct()


def cache_entries(snapshots: DataFrame) -> DataFrame:
    """(path, written_at, summoner_id, puuid) of identity cache bodies."""
    return (snapshots
            .select("path", "written_at",
                    F.explode(F.from_json("body", "map<string,string>"))
                    .alias("summoner_id", "puuid")))


def load_identity_cache(state: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Summoner id to puuid over the newest snapshot of every cache file;
    the later snapshot (then the greater path) wins a conflict."""
    snaps = latest_snapshots(state, "/puuids.json", as_of)
    return (cache_entries(snaps)
            .groupBy("summoner_id")
            .agg(F.max_by("puuid", F.struct("written_at", "path")).alias("puuid")))


# ---------------------------------------------------------------- roster and identities

def union_rosters(ladder: DataFrame, run_date: dt.date, tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """Ladder pages of one run as the roster: duplicates kept, a missing tier
    filled from the request, empty ids made null."""
    return (ladder.filter((F.col("run_date") == F.lit(run_date))
                          & F.col("request_tier").isin(list(tiers)))
            .select("entry_seq",
                    blank_to_null(F.col("summoner_id")).alias("summoner_id"),
                    blank_to_null(F.col("puuid")).alias("puuid"),
                    "summoner_name",
                    F.coalesce("tier", "request_tier").alias("tier"),
                    "league_points"))


def run_lookups(lookups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Successful lookups of the run starting at ``as_of`` (one day), the
    latest per summoner id."""
    end = as_of + dt.timedelta(days=1)
    return (lookups.filter((F.col("status") == 200)
                           & (F.col("fetched_at") >= ts_lit(as_of))
                           & (F.col("fetched_at") < ts_lit(end)))
            .groupBy("summoner_id")
            .agg(F.max_by("puuid", F.struct("fetched_at", "lookup_id")).alias("lookup_puuid")))


def resolve_identities(roster: DataFrame, cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Key (summoner id, else puuid) to puuid with its source.

    Inline puuid first, then the cache, else the entry needs a lookup.  The
    entry with the greatest ``entry_seq`` wins per key; a run lookup then
    replaces the value of a key that needed one.  An entry that gives no puuid
    leaves an earlier one of its key in place.
    """
    entries = (roster.withColumn("key", F.coalesce("summoner_id", "puuid"))
               .filter(F.col("key").isNotNull())
               .join(cache.withColumnRenamed("puuid", "cached"), "summoner_id", "left")
               .withColumn("value", F.coalesce("puuid", "cached"))
               .withColumn("source", F.when(F.col("puuid").isNotNull(), F.lit("inline"))
                           .when(F.col("cached").isNotNull(), F.lit("cache")))
               .withColumn("needs_lookup", F.col("value").isNull()))
    per_key = (entries.groupBy("key")
               .agg(F.max_by(F.struct("value", "source"), F.when(~F.col("needs_lookup"), F.col("entry_seq"))).alias("w"),
                    F.max(F.col("needs_lookup").cast("int")).alias("needs_lookup")))
    found = lookups.withColumnRenamed("summoner_id", "key")
    use_lookup = (F.col("needs_lookup") == 1) & F.col("lookup_puuid").isNotNull()
    return (per_key.join(found, "key", "left")
            .select("key",
                    F.when(use_lookup, F.col("lookup_puuid")).otherwise(F.col("w.value"))
                    .alias("puuid"),
                    F.when(use_lookup, F.lit("lookup")).otherwise(F.col("w.source"))
                    .alias("source"))
            .filter(F.col("puuid").isNotNull()))


def identity_misses(roster: DataFrame, cache: DataFrame) -> DataFrame:
    """Summoner ids with no inline puuid and no cache entry."""
    return (roster.filter(F.col("puuid").isNull() & F.col("summoner_id").isNotNull())
            .select("summoner_id").distinct()
            .join(cache.select("summoner_id"), "summoner_id", "left_anti"))


def update_identity_cache(cache: DataFrame, misses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Previous cache plus the identities this run's lookups found for its
    misses; inline identities are not cached.  Idempotent."""
    found = (misses.join(lookups, "summoner_id")
             .select("summoner_id", F.col("lookup_puuid").alias("puuid")))
    return (cache.select("summoner_id", "puuid")
            .join(found.select("summoner_id"), "summoner_id", "left_anti")
            .unionByName(found))


def identity_conflicts(ladder: DataFrame, state: DataFrame, lookups: DataFrame) -> DataFrame:
    """Summoner ids mapped to two or more puuids across every source."""
    from_ladder = ladder.select(blank_to_null(F.col("summoner_id")).alias("summoner_id"),
                                blank_to_null(F.col("puuid")).alias("puuid"))
    every_cache = state.filter(F.col("path").endswith("/puuids.json")).select("path", "written_at",
                                                                               "body")
    from_cache = cache_entries(every_cache).select(
        blank_to_null(F.col("summoner_id")).alias("summoner_id"),
        blank_to_null(F.col("puuid")).alias("puuid"))
    from_lookups = lookups.filter(F.col("status") == 200).select(
        blank_to_null(F.col("summoner_id")).alias("summoner_id"),
        blank_to_null(F.col("puuid")).alias("puuid"))
    pairs = (from_ladder.unionByName(from_cache).unionByName(from_lookups)
             .filter(F.col("summoner_id").isNotNull() & F.col("puuid").isNotNull())
             .distinct())
    return (pairs.groupBy("summoner_id")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("puuid")).alias("puuids"))
            .filter(F.col("n") >= 2)
            .select("summoner_id", "puuids"))


def ladder_tier_history(ladder: DataFrame) -> DataFrame:
    """Per ladder player and run: tier, points and change since the previous
    run the player appeared in."""
    player = F.coalesce(blank_to_null(F.col("puuid")), blank_to_null(F.col("summoner_id")))
    per_run = (ladder.withColumn("player", player)
               .filter(F.col("player").isNotNull())
               .withColumn("tier_filled", F.coalesce("tier", "request_tier"))
               .groupBy("player", "run_date")
               .agg(F.max_by(F.struct(F.col("tier_filled").alias("tier"), "league_points"),
                             "entry_seq").alias("e")))
    w = Window.partitionBy("player").orderBy("run_date")
    return (per_run.select("player", "run_date", F.col("e.tier").alias("tier"),
                           F.col("e.league_points").alias("league_points"))
            .withColumn("prev_run_date", F.lag("run_date").over(w))
            .withColumn("prev_tier", F.lag("tier").over(w))
            .withColumn("prev_lp", F.lag("league_points").over(w))
            .select("player", "run_date", "tier", "league_points", "prev_run_date",
                    F.when(F.col("prev_run_date").isNotNull(),
                           ~F.col("tier").eqNullSafe(F.col("prev_tier"))).alias("tier_changed"),
                    F.when(F.col("prev_run_date").isNotNull(),
                           F.col("league_points") - F.col("prev_lp")).alias("lp_delta")))


# ---------------------------------------------------------------- match discovery

def history_window(history: DataFrame, as_of: dt.datetime, queue: int = RANKED_SOLO_QUEUE,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    """Listings of one queue with as_of - days <= game_start <= as_of."""
    start = as_of - dt.timedelta(days=days)
    return history.filter((F.col("queue_id") == F.lit(queue))
                          & (F.col("game_start") >= ts_lit(start))
                          & (F.col("game_start") <= ts_lit(as_of)))


def recent_matches_per_player(window_rows: DataFrame, identities: DataFrame,
                              n: int = MATCHES_PER_PLAYER) -> DataFrame:
    """The ``n`` most recent matches of each resolved player.

    Repeated listings count once.  One account may hold a large share of all
    listings, so each is ranked within a part of its matches first; only the
    best ``n`` of every part meet for the final ranking, and only those are
    joined with the roster.
    """
    newest = [F.col("game_start").desc(), F.col("match_id").asc()]
    listed = (window_rows.groupBy("puuid", "match_id").agg(F.max("game_start").alias("game_start"))
              .withColumn("part", F.pmod(F.xxhash64("match_id"), F.lit(PLAYER_PARTS))))
    best = (listed.withColumn("rank", F.row_number().over(Window.partitionBy("puuid", "part").orderBy(*newest)))
            .filter(F.col("rank") <= F.lit(n)).drop("rank", "part"))
    ranked = (best.withColumn("rank", F.row_number().over(Window.partitionBy("puuid").orderBy(*newest)))
              .filter(F.col("rank") <= F.lit(n)))
    return (ranked.join(identities.select("puuid").distinct(), "puuid", "left_semi")
            .select("puuid", F.col("rank").cast("int").alias("rank"), "match_id", "game_start"))


def distinct_match_ids(recent: DataFrame) -> DataFrame:
    """Distinct candidate IDs with the number of players listing each."""
    return recent.groupBy("match_id").agg(F.count_distinct("puuid").alias("players"))


def new_match_ids(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates not yet processed (set difference by anti join; the ledger
    grows without bound, so the join strategy is left to the planner)."""
    return candidates.select("match_id").join(ledger, "match_id", "left_anti")


def last_match_requests(requests: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Status of the latest 'match' request per target (optionally one run)."""
    rows = requests.filter(F.col("endpoint") == "match")
    if run_date is not None:
        rows = rows.filter(F.col("run_date") == F.lit(run_date))
    return (rows.groupBy(F.col("target").alias("match_id"))
            .agg(F.max_by("status", F.struct("requested_at", "request_id")).alias("status")))


def match_id_of_file(file_name: Column) -> Column:
    """'<matchId>.json' -> '<matchId>'."""
    return F.regexp_replace(file_name, r"\.json$", "")


def land_raw_matches(new_ids: DataFrame, requests: DataFrame, files: DataFrame,
                     run_date: dt.date) -> DataFrame:
    """Landing outcome of each new ID: the request status, whether its file
    is in the run folder, and the landed path."""
    folder = run_date.isoformat()
    in_folder = (files.filter(F.col("run_dir") == F.lit(folder))
                 .select(match_id_of_file(F.col("file_name")).alias("match_id"))
                 .distinct().withColumn("has_file", F.lit(True)))
    landed = (F.col("status") == 200) & F.coalesce(F.col("has_file"), F.lit(False))
    return (new_ids.join(last_match_requests(requests, run_date), "match_id", "left")
            .join(in_folder, "match_id", "left")
            .select("match_id", "status", F.coalesce(landed, F.lit(False)).alias("landed"),
                    F.when(landed, F.concat(F.lit(f"{folder}/matches/"), F.col("match_id"),
                                            F.lit(".json"))).alias("path")))


def update_ledger(ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Previous IDs plus the IDs landed in this run; skipped IDs stay out."""
    return (ledger.select("match_id")
            .unionByName(landing.filter(F.col("landed")).select("match_id"))
            .distinct())


def rebuild_ledger(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger recovered from the landed files of run-date folders, with the
    source of each ID."""
    landed = (files.filter(is_run_dir(F.col("run_dir")) & (F.col("size_bytes") > 0))
              .select(match_id_of_file(F.col("file_name")).alias("match_id")).distinct()
              .withColumn("in_files", F.lit(True)))
    known = ledger.select("match_id").distinct().withColumn("in_ledger", F.lit(True))
    return (known.join(landed, "match_id", "full")
            .select("match_id",
                    F.when(F.col("in_ledger") & F.col("in_files"), F.lit("both"))
                    .when(F.col("in_ledger"), F.lit("ledger"))
                    .otherwise(F.lit("landed")).alias("source")))


# ---------------------------------------------------------------- request log

def failed_player_tags(requests: DataFrame) -> DataFrame:
    """Failed match-list requests per run and player tag (first 8 hex digits
    of the SHA-256 of the puuid), with the run's player count."""
    lists = requests.filter(F.col("endpoint") == "match_ids")
    players = lists.groupBy("run_date").agg(F.count_distinct("target").alias("players_in_run"))
    failed = (lists.filter(F.col("status") != 200)
              .groupBy("run_date", F.substring(F.sha2(F.col("target"), 256), 1, 8).alias("tag"))
              .agg(F.count(F.lit(1)).alias("failures")))
    return failed.join(players, "run_date").select("run_date", "tag", "failures", "players_in_run")


def request_outcome_summary(requests: DataFrame) -> DataFrame:
    """Requests per run and endpoint by outcome, with retries."""
    return (requests.groupBy("run_date", "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status") == 200).alias("ok"),
                 F.count_if(F.col("status") == 404).alias("not_found"),
                 F.count_if(~F.col("status").isin(200, 404)).alias("failed"),
                 F.count_if(F.col("attempts") > 1).alias("retried"),
                 F.sum("attempts").cast("long").alias("attempts_total")))


def unlanded_matches(history: DataFrame, valid_docs: DataFrame, requests: DataFrame,
                     queue: int = RANKED_SOLO_QUEUE) -> DataFrame:
    """Listed ranked matches without any valid landed document."""
    listed = (history.filter(F.col("queue_id") == F.lit(queue))
              .groupBy("match_id")
              .agg(F.count_distinct("puuid").alias("players"),
                   F.min("listed_at").alias("first_listed")))
    landed = valid_docs.select("match_id").filter(F.col("match_id").isNotNull())
    return (listed.join(landed, "match_id", "left_anti")
            .join(last_match_requests(requests).withColumnRenamed("status", "last_status"),
                  "match_id", "left")
            .select("match_id", "players", "first_listed", "last_status"))


LINEAGE_STEPS = ["fetched", "landed", "valid", "counted", "loaded"]


def match_lineage(history: DataFrame, requests: DataFrame, docs: DataFrame, loads: DataFrame,
                  queue: int = RANKED_SOLO_QUEUE) -> DataFrame:
    """Which steps from listing to warehouse each match has passed, and the first
    that it has not.

    Every source gives rows with the steps it can tell of; they meet in one
    aggregation, so that a match counts whichever source knows it.
    """
    def passed(rows: DataFrame, match_id: Column, **steps: Column) -> DataFrame:
        return rows.select(match_id.alias("match_id"), *[steps.get(s, F.lit(False)).alias(s) for s in ["listed", *LINEAGE_STEPS]])

    yes, valid = F.lit(True), F.col("reason").isNull()
    counts = valid & (F.col("game_duration") >= MIN_GAME_DURATION_S) & F.exists("participants", lambda p: p["team_position"] != "")
    rows = passed(history.filter(F.col("queue_id") == F.lit(queue)), F.col("match_id"), listed=yes)
    for other in (passed(requests.filter(F.col("endpoint") == "match"), F.col("target"), fetched=F.col("status") == 200),
                  passed(docs.filter(is_run_dir(F.col("run_dir"))), match_id_of_file(F.col("file_name")),
                         landed=F.col("size_bytes") > 0, valid=valid, counted=F.coalesce(counts, F.lit(False))),
                  passed(loads.filter(F.col("match_id").isNotNull()), F.col("match_id"), loaded=yes)):
        rows = rows.unionByName(other)
    found = rows.groupBy("match_id").agg(*[F.bool_or(s).alias(s) for s in ["listed", *LINEAGE_STEPS]])
    return found.withColumn("lost_at", F.coalesce(*[F.when(~F.col(s), F.lit(s)) for s in LINEAGE_STEPS]))
