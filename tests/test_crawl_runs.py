"""Whole crawl runs over made-up tables: what lands, and how often."""

import datetime as dt
import json

import pytest

from lanestat.plans import jobs
from lanestat.sources.tables import TABLE_SCHEMAS

AS_OF = dt.datetime(2026, 7, 27, 6, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
RUN = AS_OF.date()


@pytest.fixture
def tables(spark, scratch):
    """One player with two recent matches, of which the first can be fetched."""
    def write(available, old=("EUW1_0",)):
        rows = {
            "ladder_entries": [(1, RUN, "CHALLENGER", 1, "s1", None, "Made Up", 1, "CHALLENGER", "I", 1, 1, AS_OF)],
            "summoner_lookups": [(1, "s1", 200, "p1", 1, AS_OF)],
            "match_history": [("p1", f"EUW1_{i}", 420, AS_OF - DAY, AS_OF) for i in range(3)],
            "api_requests": [(i, RUN, "match", f"EUW1_{i}", 200 if f"EUW1_{i}" in available else 503, 1, AS_OF) for i in range(3)],
            "match_files": [(RUN.isoformat(), f"{m}.json", f'"{m}"', 8, AS_OF) for m in available],
            "state_files": [("cache/shard-00000/processed_matches.json", AS_OF - DAY, json.dumps(list(old))),
                            ("cache/shard-00000/puuids.json", AS_OF - DAY, "{}")],
            "raw_matches": [],
        }
        for name, some in rows.items():
            spark.createDataFrame(some, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/in/{name}.parquet")
        return f"{scratch}/in"
    return write


def payloads(spark, folder):
    return sorted(r.match_id for r in spark.read.parquet(f"{folder}/raw").collect())


def landed(rows):
    return sorted(r.match_id for r in rows.collect() if r.landed)


def test_runs_on_one_day_land_each_match_once(spark, scratch, tables):
    out = f"{scratch}/out"
    assert landed(jobs.incremental_ingest(spark, tables(["EUW1_1"]), AS_OF, out)) == ["EUW1_1"]
    both = tables(["EUW1_1", "EUW1_2"])
    assert [landed(jobs.incremental_ingest(spark, both, AS_OF, out)) for _ in range(3)] == [["EUW1_2"], [], []]
    assert payloads(spark, out) == ["EUW1_1", "EUW1_2"]
    newest = spark.read.parquet(f"{out}/state").filter("batch = 3 and path like '%processed%'").collect()
    assert sorted(m for r in newest for m in json.loads(r.body)) == ["EUW1_0", "EUW1_1", "EUW1_2"]


def test_cache_keeps_what_earlier_runs_looked_up(spark, scratch, tables):
    out = f"{scratch}/out"
    for _ in range(2):
        jobs.incremental_ingest(spark, tables(["EUW1_1"]), AS_OF, out)
    caches = spark.read.parquet(f"{out}/state").filter("path like '%puuids%'").collect()
    assert {r.body for r in caches} == {'{"s1":"p1"}'}


def test_second_landing_adds_to_the_first(spark, scratch, tables):
    out = f"{scratch}/out"
    jobs.land_raw_matches(spark, tables(["EUW1_1"]), AS_OF, out)
    both = tables(["EUW1_1", "EUW1_2"], old=["EUW1_0", "EUW1_1"])
    for _ in range(2):
        assert landed(jobs.land_raw_matches(spark, both, AS_OF, out)) == ["EUW1_2"]
    assert payloads(spark, out) == ["EUW1_1", "EUW1_2"]


def test_interrupted_landing_is_not_repeated(spark, scratch, tables):
    """Payloads were written, the state was not."""
    out, both = f"{scratch}/out", tables(["EUW1_1", "EUW1_2"])
    jobs.land_raw_matches(spark, both, AS_OF, out)
    assert landed(jobs.incremental_ingest(spark, both, AS_OF, out)) == ["EUW1_1", "EUW1_2"]
    assert payloads(spark, out) == ["EUW1_1", "EUW1_2"]
