"""End-to-end jobs: per-run reports, replay, backfill, crawl runs and audit.

Jobs write their outputs below a folder (by default a fresh one under the
work folder, ``spark.checkpoint.dir``) and return a DataFrame read from
what they computed.  The parsed documents of a job are checkpointed once
(reliable checkpoint in the shared work folder), so every output reads the
same parse and a lost executor only re-reads checkpoint files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanestat import config
from lanestat.functions.expressions import is_run_dir
from lanestat.operators import discovery as X
from lanestat.operators import documents as D
from lanestat.operators import ranking as R
from lanestat.operators import reports as P
from lanestat.operators import stats as S
from lanestat.plans.crawl import CrawlInputs, latest_run_date, run_start
from lanestat.plans.raw_zone import latest_run_dir, report_time
from lanestat.session import new_run_folder, path_exists, work_dir
from lanestat.sources.document_store import DocumentStore
from lanestat.sources.documents import parse_match_files
from lanestat.sources.tables import read_table

FLAT_COLUMNS = ["team_position", "rank", "champion", "games", "wins", "win_rate", "pick_rate",
                "avg_kda", "patch"]

AUDIT_METRICS = ["entries_challenger", "entries_grandmaster", "ids_total", "ids_processed", "ids_new", "files",
                 "malformed_files", "rows_parsed", "rows_filtered", "stat_groups", "patches", "champions"]


class GateFailed(RuntimeError):
    """More than the allowed share of a batch's files is malformed."""


class NoValidRows(RuntimeError):
    """No participant row survived parsing and filtering."""


def _parsed(files: DataFrame) -> DataFrame:
    """Parse once and checkpoint the narrow result (bodies dropped)."""
    work_dir(files.sparkSession)
    return parse_match_files(files).drop("body").checkpoint(eager=True)


def _per_run(docs: DataFrame, by: tuple[str, ...]):
    valid = D.filter_valid(D.flatten_participants(D.valid_documents(docs)))
    base = S.count_base(valid, by).checkpoint()
    counts = S.counts_of(base, by=by)
    patch = S.current_patch(counts, by=by)
    eligible = S.eligible_stats(counts, patch, config.MIN_GAMES, by=by)
    ranked = R.ranked_by_role(eligible, by=by)
    return base, counts, patch, ranked


def run_report(spark: SparkSession, files: DataFrame, output: str, as_of: dt.datetime) -> DataFrame:
    """Report job over one run's landed files; see :func:`report_documents`."""
    return report_documents(_parsed(files), output, as_of)


def report_documents(docs: DataFrame, output: str, as_of: dt.datetime) -> DataFrame:
    """Report job over one run's parsed documents, which are read several times.

    Gate first (no write before it), fail when nothing valid remains, then
    write the quarantine list, the summary, the top and the by-role
    reports.  Returns the by-role report in flat form.
    """
    failed = [r.run_dir for r in D.malformed_gate(docs).filter(~F.col("passed")).collect()]
    if failed:
        raise GateFailed(f"malformed share above the limit in {sorted(failed)}")
    base, counts, patch, ranked = _per_run(docs, ())
    if base.isEmpty():
        raise NoValidRows("no valid participant row in the run")
    D.quarantine_malformed(docs).write.mode("overwrite").parquet(f"{output}/quarantine")
    P.write_report(P.meta_summary(base, counts, patch, as_of), f"{output}/meta_summary")
    P.write_report(P.top_champions_report(R.top_per_role(ranked.drop("rank"))),
                   f"{output}/top_champions")
    P.write_report(P.champions_by_role_report(ranked), f"{output}/champions_by_role")
    flat = P.flat_report(ranked)
    flat.write.mode("overwrite").parquet(f"{output}/ranked_flat")
    return docs.sparkSession.read.parquet(f"{output}/ranked_flat").select(*FLAT_COLUMNS)


def meta_report(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                output: str | None = None, store: DocumentStore | None = None) -> DataFrame:
    """The report job for one run folder (default: the latest crawl run's
    date).  Other folders are ignored, so statistics are per run.  With a
    ``store`` of parsed documents nothing is parsed again."""
    if run_dir is None:
        run_dir = latest_run_date(spark, tables_dir).isoformat()
    output = output or new_run_folder(spark, "meta_report")
    if store is None:
        store = DocumentStore(spark, new_run_folder(spark, "documents"))
        store.refresh(read_table(spark, tables_dir, "match_files").filter(F.col("run_dir") == run_dir))
    docs = store.documents(run_dir)
    return report_documents(docs, output, report_time(run_date_of(docs, run_dir)))


def run_date_of(docs: DataFrame, run_dir: str) -> dt.date:
    """The date that a run folder names; that of its newest file if it names none."""
    try:
        return dt.date.fromisoformat(run_dir)
    except ValueError:
        newest = docs.agg(F.unix_seconds(F.max("modified_at"))).first()[0]
        return dt.datetime.fromtimestamp(newest or 0, dt.timezone.utc).date()


def replay_latest_partition(spark: SparkSession, tables_dir: str, output: str | None = None,
                            store: DocumentStore | None = None) -> DataFrame:
    """Rerun the report job on the newest run-date-shaped folder."""
    run_dir = latest_run_dir(read_table(spark, tables_dir, "match_files"))
    return meta_report(spark, tables_dir, run_dir, output or new_run_folder(spark, "replay_latest_partition"), store)


def backfill_runs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per-run reports for every run-date-shaped folder in one Spark job.

    Every statistic is keyed by ``run_dir`` as well, so each folder gets its
    own patch totals, current patch and ranking, and the folders are
    processed together rather than in a driver loop.  Folders whose gate
    fails or that have no valid row are listed as skipped with the reason.
    """
    output = output or new_run_folder(spark, "backfill_runs")
    by = ("run_dir",)
    files = read_table(spark, tables_dir, "match_files").filter(is_run_dir(F.col("run_dir")))
    docs = _parsed(files)
    gate = D.malformed_gate(docs)
    base, counts, patch, ranked = _per_run(docs, by)
    with_rows = base.select("run_dir").distinct().withColumn("has_rows", F.lit(True))
    decision = (gate.join(with_rows, "run_dir", "left")
                .withColumn("reason", F.when(~F.col("passed"), F.lit("gate_failed"))
                            .when(F.col("has_rows").isNull(), F.lit("no_valid_rows"))))
    decision.write.mode("overwrite").parquet(f"{output}/_decisions")
    decision = spark.read.parquet(f"{output}/_decisions")
    decision.filter(F.col("reason").isNotNull()).select("run_dir", "reason") \
        .write.mode("overwrite").parquet(f"{output}/skipped")
    kept = decision.filter(F.col("reason").isNull()).select("run_dir")
    ranked = ranked.join(kept, "run_dir", "left_semi")
    reports = P.champions_by_role_report(ranked, by=by, scopes=kept)
    P.write_report(reports, f"{output}/champions_by_role", by)
    top = P.top_champions_report(R.top_per_role(ranked.drop("rank"), by=by), by=by, scopes=kept)
    P.write_report(top, f"{output}/top_champions", by)
    P.write_report(P.run_summaries(base.join(kept, "run_dir", "left_semi"), patch), f"{output}/meta_summary", by)
    flat = P.flat_report(ranked, by=by)
    flat.write.mode("overwrite").parquet(f"{output}/ranked_flat")
    return spark.read.parquet(f"{output}/ranked_flat").select("run_dir", *FLAT_COLUMNS)


def leaderboard_changes(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Champions that entered, left, rose or fell on each run's top report.

    The reports come from :func:`backfill_runs`, which writes them to
    ``output``; each run is compared with the reported run before it.
    """
    output = output or new_run_folder(spark, "leaderboard_changes")
    top = backfill_runs(spark, tables_dir, output).filter(F.col("rank") <= config.TOP_N)
    # One row per run folder, so a single ordered pass over them is enough.
    runs = (spark.read.parquet(f"{output}/_decisions").filter(F.col("reason").isNull())
            .select("run_dir", F.lag("run_dir").over(Window.orderBy("run_dir")).alias("prev_run_dir"))
            .filter(F.col("prev_run_dir").isNotNull()))
    return R.board_changes(top, runs)


def run_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The counts of one crawl and report run as (metric, value) rows."""
    c = CrawlInputs(spark, tables_dir, as_of)
    folder = c.run_date.isoformat()
    roster = c.roster().agg(
        F.count_if(F.col("tier") == "CHALLENGER").alias("entries_challenger"),
        F.count_if(F.col("tier") == "GRANDMASTER").alias("entries_grandmaster"))
    ledger = c.ledger().withColumn("processed", F.lit(True))
    ids = (c.candidates().join(ledger, "match_id", "left")
           .agg(F.count(F.lit(1)).alias("ids_total"),
                F.count_if(F.col("processed").isNotNull()).alias("ids_processed"),
                F.count_if(F.col("processed").isNull()).alias("ids_new")))
    # Files and participants are counted while the run's documents are stored.
    store = DocumentStore(spark, new_run_folder(spark, "run_audit"))
    counts = store.refresh(c.files.filter(F.col("run_dir") == folder))
    stats = S.champion_stats(D.filter_valid(D.flatten_participants(store.documents(folder)))).agg(
        F.count(F.lit(1)).alias("stat_groups"),
        F.count_distinct("patch").alias("patches"),
        F.count_distinct("champion_name").alias("champions"))
    for part in (roster, ids, stats):
        counts |= part.first().asDict()
    return spark.createDataFrame([(name, counts[name]) for name in AUDIT_METRICS], "metric string, value long")


# ---------------------------------------------------------------- crawl runs

LEDGER_FILE = "processed_matches.json"
CACHE_FILE = "puuids.json"
# Match IDs or identities in one state file, at most about this many.
IDS_PER_SHARD = 100_000
REPLAY_COLUMNS = ("run_date date, roster long, players long, candidates long, new_ids long, landed long, "
                  "skipped long, ledger_size long, cache_size long")


def _shard_count(state: DataFrame, suffix: str) -> int:
    n = state.filter(F.col("path").endswith(suffix)).select("path").distinct().count()
    return max(n, 1)


def ledger_snapshot(ledger: DataFrame, shards: int, written_at: dt.datetime) -> DataFrame:
    """A list-form ledger snapshot: one JSON array per shard file.

    IDs are spread over the shards by hash, so each file stays bounded as
    the ledger grows with the number of shards.
    """
    shard = F.pmod(F.xxhash64("match_id"), F.lit(shards))
    return (ledger.groupBy(shard.alias("shard"))
            .agg(F.to_json(F.array_sort(F.collect_list("match_id"))).alias("body"))
            .select(F.format_string(f"cache/shard-%05d/{LEDGER_FILE}", "shard").alias("path"),
                    X.ts_lit(written_at).alias("written_at"), "body"))


def cache_snapshot(cache: DataFrame, shards: int, written_at: dt.datetime) -> DataFrame:
    """An identity cache snapshot: one JSON object per shard file."""
    shard = F.pmod(F.xxhash64("summoner_id"), F.lit(shards))
    return (cache.groupBy(shard.alias("shard"))
            .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("summoner_id", "puuid"))))).alias("body"))
            .select(F.format_string(f"cache/shard-%05d/{CACHE_FILE}", "shard").alias("path"),
                    X.ts_lit(written_at).alias("written_at"), "body"))


def store_payloads(c: CrawlInputs, landing: DataFrame, output: str) -> None:
    """Write the landed payloads that ``output`` lacks under their run date.

    Each call writes a batch of its own, named by the matches it holds: a retry
    after a crash replaces its own files, and a later call adds to them.
    """
    folder = f"{output}/raw/run_date={c.run_date.isoformat()}"
    ids = landing.filter(F.col("landed")).select("match_id")
    if path_exists(c.spark, folder):
        stored = c.spark.read.schema("match_id string, body string, batch string").parquet(folder)
        ids = ids.join(stored.select("match_id"), "match_id", "left_anti")
    ids = ids.checkpoint()
    number, name = ids.agg(F.count("*"), F.bit_xor(F.xxhash64("match_id"))).first()
    if number:
        payloads = (c.files.filter(F.col("run_dir") == c.run_date.isoformat())
                    .withColumn("match_id", X.match_id_of_file(F.col("file_name")))
                    .join(ids, "match_id", "left_semi").select("match_id", "body"))
        payloads.write.mode("overwrite").parquet(f"{folder}/batch={number}-{name & (1 << 64) - 1:016x}")


def crawl_run(spark: SparkSession, tables_dir: str, as_of=None, output: str | None = None,
              rebuild: bool = False) -> DataFrame:
    """One crawl run over the landed responses.

    Roster, identities, recent IDs, new-ID selection and landing; then a new
    ledger snapshot (landed IDs only) and a new identity cache snapshot
    (looked-up IDs only) are written after the payloads.  Snapshots the job
    wrote before (in ``output``) count as state, so rerunning adds nothing.
    With ``rebuild`` the ledger is first recovered from the landed files.
    When no ID is new the latest run folder is replayed instead.
    """
    output = output or new_run_folder(spark, "crawl_run")
    work_dir(spark)
    state_path = f"{output}/state"
    batch, own_state = _newest_state(spark, state_path)
    c = CrawlInputs(spark, tables_dir, as_of, own_state)
    if rebuild:
        ledger = X.rebuild_ledger(c.ledger(every_snapshot=True), c.files).select("match_id")
    else:
        ledger = c.ledger()
    landing = c.landing(ledger)
    landing = landing.checkpoint()
    nothing_new = landing.isEmpty()
    if not nothing_new:
        store_payloads(c, landing, output)
    # Looked-up identities and a recovered ledger are kept even when no match is new.
    new_ledger = X.update_ledger(ledger, landing)
    cache = X.update_identity_cache(c.cache(), c.misses(), c.lookups())
    write_state(new_ledger, cache, c, f"{state_path}/batch={batch}")
    if nothing_new:
        try:
            replay_latest_partition(spark, tables_dir, f"{output}/replay")
        except (GateFailed, NoValidRows) as err:
            # The crawl itself succeeded; record why the replay wrote nothing.
            spark.createDataFrame([(str(err),)], "reason string") \
                .write.mode("overwrite").parquet(f"{output}/replay_skipped")
        return landing.select("match_id", "landed")
    skipped = landing.filter(~F.col("landed")).count()
    failed_players = (c.requests.filter((F.col("endpoint") == "match_ids")
                                        & (F.col("run_date") == F.lit(c.run_date))
                                        & (F.col("status") != 200))
                      .select("target").distinct().count())
    spark.createDataFrame([(c.run_date, skipped, failed_players)],
                          "run_date date, skipped_matches long, skipped_players long") \
        .write.mode("overwrite").parquet(f"{output}/counts_{c.run_date.isoformat()}")
    return landing.select("match_id", "landed")


def write_state(ledger: DataFrame | None, cache: DataFrame | None, c: CrawlInputs, path: str) -> None:
    """Write ledger and cache snapshots as state files, in shards whose number
    grows with what they hold."""
    parts = []
    if ledger is not None:
        shards = max(_shard_count(c.state, "/" + LEDGER_FILE), -(-ledger.count() // IDS_PER_SHARD))
        parts.append(ledger_snapshot(ledger, shards, c.as_of))
    if cache is not None:
        shards = max(_shard_count(c.state, "/" + CACHE_FILE), -(-cache.count() // IDS_PER_SHARD))
        parts.append(cache_snapshot(cache, shards, c.as_of))
    snapshots = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    snapshots.write.mode("overwrite").parquet(path)


def _newest_state(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The number of the next state batch, and the snapshots of the newest one.

    Every batch is complete, so earlier ones no longer count.
    """
    if not path_exists(spark, path):
        return 0, None
    state = spark.read.schema("path string, written_at timestamp, body string, batch int").parquet(path)
    newest = state.agg(F.max("batch")).first()[0]
    return (0, None) if newest is None else (newest + 1, state.filter(F.col("batch") == newest).drop("batch"))


def incremental_ingest(spark: SparkSession, tables_dir: str, as_of=None,
                       output: str | None = None) -> DataFrame:
    """One crawl run with the ledger as last written, in ``output`` if it has one."""
    return crawl_run(spark, tables_dir, as_of, output)


def resume_after_stop(spark: SparkSession, tables_dir: str, as_of=None,
                      output: str | None = None) -> DataFrame:
    """Restart of a stopped crawl run: the ledger is rebuilt from the files
    already landed in run folders, so nothing saved is fetched again."""
    return crawl_run(spark, tables_dir, as_of, output, rebuild=True)


def crawl_history_replay(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild ledger and identity cache by replaying every past crawl run.

    Each run starts from the state its predecessor left, so runs follow each
    other; the work within a run is distributed.  Landed IDs are appended to
    the ledger run by run.  The final state is written to ``output`` as state
    files; returns the counts of each run.
    """
    output = output or new_run_folder(spark, "crawl_history_replay")
    work_dir(spark)
    dates = [r.run_date for r in read_table(spark, tables_dir, "ladder_entries")
             .select("run_date").distinct().orderBy("run_date").collect()]
    ledger = spark.createDataFrame([], "match_id string")
    cache = spark.createDataFrame([], "summoner_id string, puuid string")
    counts, known = [], 0
    for run_date in dates:
        c = CrawlInputs(spark, tables_dir, run_start(run_date))
        roster, lookups = c.roster(), c.lookups()
        identities = X.resolve_identities(roster, cache, lookups).checkpoint()
        candidates = X.distinct_match_ids(X.recent_matches_per_player(c.window(), identities)).checkpoint()
        landed_path = f"{output}/landed/run_date={run_date}"
        X.land_raw_matches(X.new_match_ids(candidates, ledger), c.requests, c.files, run_date).write.parquet(landed_path)
        new, landed = spark.read.parquet(landed_path).agg(F.count(F.lit(1)), F.count_if("landed")).first()
        ledger = spark.read.parquet(f"{output}/landed").filter("landed").select("match_id")
        cache = X.update_identity_cache(cache, X.identity_misses(roster, cache), lookups).checkpoint()
        known += landed
        counts.append((run_date, roster.count(), identities.select("puuid").distinct().count(), candidates.count(),
                       new, landed, new - landed, known, cache.count()))
    if dates:
        write_state(ledger, cache, c, f"{output}/state")
    return spark.createDataFrame(counts, REPLAY_COLUMNS)


def land_raw_matches(spark: SparkSession, tables_dir: str, as_of=None, output: str | None = None) -> DataFrame:
    """Land the requested new matches: payloads and the number of skipped ones
    go to ``output``; returns the outcome of each match."""
    output = output or new_run_folder(spark, "land_raw_matches")
    work_dir(spark)
    c = CrawlInputs(spark, tables_dir, as_of)
    landing = c.landing().checkpoint()
    store_payloads(c, landing, output)
    landing.agg(F.count_if(~F.col("landed")).alias("skipped_matches")).write.mode("overwrite").parquet(f"{output}/counts")
    return landing


def update_ledger(spark: SparkSession, tables_dir: str, as_of=None, output: str | None = None) -> DataFrame:
    """The next ledger, written to ``output`` as state files."""
    work_dir(spark)
    c = CrawlInputs(spark, tables_dir, as_of)
    ledger = c.ledger()
    new = X.update_ledger(ledger, c.landing(ledger)).checkpoint()
    write_state(new, None, c, output or new_run_folder(spark, "update_ledger"))
    return new


def update_identity_cache(spark: SparkSession, tables_dir: str, as_of=None, output: str | None = None) -> DataFrame:
    """The next identity cache, written to ``output`` as state files."""
    work_dir(spark)
    c = CrawlInputs(spark, tables_dir, as_of)
    new = X.update_identity_cache(c.cache(), c.misses(), c.lookups()).checkpoint()
    write_state(None, new, c, output or new_run_folder(spark, "update_identity_cache"))
    return new


def rebuild_ledger(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The ledger recovered from landed files, written to ``output`` as state files."""
    work_dir(spark)
    c = CrawlInputs(spark, tables_dir)
    found = X.rebuild_ledger(X.load_ledger(read_table(spark, tables_dir, "state_files")), c.files).checkpoint()
    write_state(found.select("match_id"), None, c, output or new_run_folder(spark, "rebuild_ledger"))
    return found
