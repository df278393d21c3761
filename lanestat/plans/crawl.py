"""Crawl-bookkeeping queries over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and an optional ``as_of``, the
start of the crawl run.  When ``as_of`` is not given it is the newest run
recorded in the ladder pages, at the crawl hour of its run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanestat import config
from lanestat.operators import discovery as X
from lanestat.operators import identities as I
from lanestat.session import work_dir
from lanestat.sources.tables import read_table


def latest_run_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """The newest crawl run recorded in the ladder pages (one value)."""
    row = read_table(spark, tables_dir, "ladder_entries").agg(F.max("run_date")).first()
    if row is None or row[0] is None:
        raise RuntimeError("no crawl run recorded in the ladder pages")
    return row[0]


def run_start(run_date: dt.date) -> dt.datetime:
    return dt.datetime(run_date.year, run_date.month, run_date.day, config.CRAWL_HOUR_UTC,
                       tzinfo=dt.timezone.utc)


def resolve_as_of(spark: SparkSession, tables_dir: str,
                  as_of: dt.datetime | str | None) -> dt.datetime:
    if as_of is None:
        return run_start(latest_run_date(spark, tables_dir))
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


class CrawlInputs:
    """The landed tables one crawl run reads, and its run time."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 as_of: dt.datetime | str | None = None,
                 own_state: DataFrame | None = None):
        """``own_state``: the newest snapshots of earlier runs into the same
        output, complete in themselves."""
        self.spark = spark
        self.as_of = resolve_as_of(spark, tables_dir, as_of)
        self.run_date = X.utc_date(self.as_of)
        self.ladder = read_table(spark, tables_dir, "ladder_entries")
        self.lookups_all = read_table(spark, tables_dir, "summoner_lookups")
        self.history = read_table(spark, tables_dir, "match_history")
        self.requests = read_table(spark, tables_dir, "api_requests")
        self.files = read_table(spark, tables_dir, "match_files")
        self.state = read_table(spark, tables_dir, "state_files")
        self.own_state = own_state

    def roster(self) -> DataFrame:
        return X.union_rosters(self.ladder, self.run_date)

    def cache(self) -> DataFrame:
        if self.own_state is not None:
            return X.load_identity_cache(self.own_state)
        return X.load_identity_cache(self.state, self.as_of)

    def lookups(self) -> DataFrame:
        return X.run_lookups(self.lookups_all, self.as_of)

    def identities(self) -> DataFrame:
        return X.resolve_identities(self.roster(), self.cache(), self.lookups())

    def misses(self) -> DataFrame:
        return X.identity_misses(self.roster(), self.cache())

    def window(self) -> DataFrame:
        return X.history_window(self.history, self.as_of)

    def recent(self) -> DataFrame:
        return X.recent_matches_per_player(self.window(), self.identities())

    def candidates(self) -> DataFrame:
        return X.distinct_match_ids(self.recent())

    def ledger(self, every_snapshot: bool = False) -> DataFrame:
        known = X.load_ledger(self.state, None if every_snapshot else self.as_of)
        return known if self.own_state is None else known.union(X.load_ledger(self.own_state)).distinct()

    def new_ids(self, ledger: DataFrame | None = None) -> DataFrame:
        return X.new_match_ids(self.candidates(), self.ledger() if ledger is None else ledger)

    def landing(self, ledger: DataFrame | None = None) -> DataFrame:
        return X.land_raw_matches(self.new_ids(ledger), self.requests, self.files, self.run_date)


def union_rosters(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).roster()


def resolve_identities(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).identities()


def identity_misses(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).misses()


def history_window(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).window()


def recent_matches_per_player(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).recent()


def distinct_match_ids(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).candidates()


def new_match_ids(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return CrawlInputs(spark, tables_dir, as_of).new_ids()


def load_ledger(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Processed IDs over the newest snapshot of each ledger file; with no
    ``as_of`` every snapshot counts."""
    state = read_table(spark, tables_dir, "state_files")
    return X.load_ledger(state, resolve_as_of(spark, tables_dir, as_of) if as_of else None)


def load_identity_cache(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    state = read_table(spark, tables_dir, "state_files")
    return X.load_identity_cache(state, resolve_as_of(spark, tables_dir, as_of) if as_of else None)


def failed_player_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.failed_player_tags(read_table(spark, tables_dir, "api_requests"))


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.request_outcome_summary(read_table(spark, tables_dir, "api_requests"))


def identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.identity_conflicts(read_table(spark, tables_dir, "ladder_entries"),
                                read_table(spark, tables_dir, "state_files"),
                                read_table(spark, tables_dir, "summoner_lookups"))


def ladder_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.ladder_tier_history(read_table(spark, tables_dir, "ladder_entries"))


def unlanded_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lanestat.operators.documents import valid_documents
    from lanestat.plans.raw_zone import documents
    return X.unlanded_matches(read_table(spark, tables_dir, "match_history"),
                              valid_documents(documents(spark, tables_dir)),
                              read_table(spark, tables_dir, "api_requests"))


def match_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each ranked match came from listing to warehouse."""
    from lanestat.plans.raw_zone import documents
    return X.match_lineage(read_table(spark, tables_dir, "match_history"), read_table(spark, tables_dir, "api_requests"),
                           documents(spark, tables_dir), read_table(spark, tables_dir, "raw_matches"))


def player_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player behind every summoner id and puuid that was ever landed."""
    from lanestat.plans.raw_zone import documents
    work_dir(spark)
    pairs = I.identity_pairs(read_table(spark, tables_dir, "ladder_entries"), read_table(spark, tables_dir, "state_files"),
                             read_table(spark, tables_dir, "summoner_lookups"), documents(spark, tables_dir)).checkpoint()
    return I.player_identity_groups(pairs)
