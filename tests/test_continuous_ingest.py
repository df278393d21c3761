"""Landing from a stream of listings.  All listings and payloads are made up."""

import datetime as dt

import pytest
from docs_factory import files_frame
from pyspark.sql import functions as F

from lanestat.sources.tables import TABLE_SCHEMAS
from lanestat.streaming.ingest import ContinuousIngest
from lanestat.streaming.jobs import read_table_stream

T = dt.datetime(2026, 7, 20, 6, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def listing(match, start=T - DAY, listed=T, queue=420, player="p"):
    return (player, match, queue, start, listed)


def payload(match, body="{}", run_dir="2026-07-20", modified=T):
    return (run_dir, f"{match}.json", body, len(body), modified)


SLICES = [
    [listing("M1"), listing("M2", listed=T + DAY), listing("old"), listing("M1", player="q"), listing("M9", queue=440)],
    [listing("M2"), listing("M3", start=T - 7 * DAY), listing("M4", start=T - 7 * DAY - dt.timedelta(microseconds=1)),
     listing("M5", start=T), listing("M6", start=T + dt.timedelta(microseconds=1))],
    [listing("M1", listed=T - dt.timedelta(hours=1)), listing("lost"), listing("M3", listed=T + DAY)],
]
FILES = [payload("M1", "late", "2026-07-21", T + DAY), payload("M1", "first"), payload("M2", ""), payload("M2", "second", "2026-07-21"),
         payload("M3", "stray", "debug"), payload("M3", "third"), payload("M5", "fifth"), payload("old", "old"), payload("M9", "x")]
WANT = {"M1": (T - dt.timedelta(hours=1), "2026-07-20", "first"), "M2": (T, "2026-07-21", "second"), "M3": (T, "2026-07-20", "third"),
        "M5": (T, "2026-07-20", "fifth"), "lost": (T, None, None)}


def run(spark, folder, slices, restart=False):
    """Stream the slices, one file each; with ``restart`` every file meets a new job."""
    files = files_frame(spark, FILES)
    for rows in slices:
        spark.createDataFrame(rows, TABLE_SCHEMAS["match_history"]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if restart:
            ingest = stream(spark, folder, files)
    return ingest if restart else stream(spark, folder, files)


def stream(spark, folder, files):
    ingest = ContinuousIngest(spark, f"{folder}/crawl")
    ingest.begin(spark.createDataFrame([("old",), ("older",)], "match_id string"))
    ingest.start(read_table_stream(spark, f"{folder}/in", "match_history", files_per_trigger=1), files).awaitTermination()
    return ingest


def landed(ingest):
    bodies = [tuple(r) for r in ingest.payloads().select("match_id", "body").collect()]
    assert len(bodies) == len({match for match, _ in bodies})
    bodies = dict(bodies)
    rows = ingest.outcome().withColumn("first_listed", F.unix_micros("first_listed")).collect()
    return {r.match_id: (dt.datetime.fromtimestamp(r.first_listed / 1e6, dt.timezone.utc), r.run_dir, bodies.get(r.match_id)) for r in rows}


@pytest.mark.parametrize("restart", [False, True])
@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0]])
def test_batches_order_and_restarts_change_nothing(spark, scratch, restart, order):
    assert landed(run(spark, scratch, [SLICES[i] for i in order], restart)) == WANT


def test_one_batch_gives_the_same(spark, scratch):
    assert landed(run(spark, scratch, [sum(SLICES, [])])) == WANT


def test_repeated_batch_replaces_itself_and_late_payload_lands(spark, scratch):
    ingest = ContinuousIngest(spark, scratch)
    listings = spark.createDataFrame([listing("M1"), listing("lost")], TABLE_SCHEMAS["match_history"])
    files = files_frame(spark, FILES)
    for _ in range(2):
        ingest.land(listings, files, 0)
    assert [r.match_id for r in ingest.ledger.before(9).collect()] == ["M1"]
    ingest.land(listings, files_frame(spark, FILES + [payload("lost", "found")]), 1)
    assert sorted(tuple(r) for r in ingest.payloads().select("match_id", "body", "batch").collect()) == [
        ("M1", "first", 0), ("lost", "found", 1)]


def test_ledger_is_not_shuffled(spark, scratch):
    ingest = ContinuousIngest(spark, scratch)
    ingest.begin(spark.range(100_000).selectExpr("concat('M', id) as match_id"))
    ids = spark.range(50_000, 150_000).selectExpr("concat('M', id) as match_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        new = ids.join(ingest.ledger.before(0), "match_id", "left_anti")
        assert new.count() == 50_000
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan, plan
