import datetime as dt
import os

from docs_factory import file_row, files_frame, match, participant

from lanestat.operators import documents as D
from lanestat.operators import stats as S
from lanestat.sources.documents import parse_match_files
from lanestat.streaming import jobs as J
from lanestat.streaming.merge import MatchTable

T0 = dt.datetime(2026, 4, 6, 7, tzinfo=dt.timezone.utc)


def landed_rows():
    rows = []
    for i in range(6):
        rows.append(file_row(match(f"EUW1_{i}"), run_dir="2026-04-06",
                             modified=T0 + dt.timedelta(minutes=i)))
    # A copy of EUW1_1 landed a week later, a malformed file and a late file.
    rows.append(file_row(match("EUW1_1"), run_dir="2026-04-13", modified=T0 + dt.timedelta(days=7)))
    rows.append(file_row("{", run_dir="2026-04-13", file_name="bad.json",
                         modified=T0 + dt.timedelta(days=7)))
    rows.append(file_row(match("EUW1_9", participants=[participant("Late")]), run_dir="2026-04-06",
                         modified=T0 - dt.timedelta(days=30)))
    return rows


def land(spark, rows, folder, parts):
    """Write rows as several Parquet files, one per arrival slice, in
    modification-time order as a landing process would."""
    ordered = sorted(rows, key=lambda r: r[4])
    size = -(-len(ordered) // parts)
    for k in range(0, len(ordered), size):
        files_frame(spark, ordered[k:k + size]).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, per_trigger=1):
    return J.read_table_stream(spark, folder, "match_files", per_trigger)


def test_flatten_stream_equals_batch_across_restarts(spark, scratch):
    rows = landed_rows()
    land(spark, rows[:5], f"{scratch}/in", 2)
    J.await_all(J.flatten_to_table(stream(spark, f"{scratch}/in"), f"{scratch}/out",
                                   f"{scratch}/chk"))
    land(spark, rows[5:], f"{scratch}/in", 2)
    # Restart from the checkpoint: already processed files are not read again.
    J.await_all(J.flatten_to_table(stream(spark, f"{scratch}/in"), f"{scratch}/out",
                                   f"{scratch}/chk"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out")
                 .select(*D.PARTICIPANT_COLUMNS).collect())
    want = sorted(tuple(r) for r in D.flatten_participants(
        parse_match_files(files_frame(spark, rows))).select(*D.PARTICIPANT_COLUMNS).collect())
    assert got == want


def test_stream_stats_and_dedupe(spark, scratch):
    rows = landed_rows()
    land(spark, rows, f"{scratch}/in", 3)
    J.await_all(J.champion_stats_streams(stream(spark, f"{scratch}/in"), f"{scratch}/stats",
                                         f"{scratch}/chk1"))
    got = sorted(tuple(r) for r in J.read_champion_stats(spark, f"{scratch}/stats").collect())
    batch = S.champion_stats(D.filter_valid(D.flatten_participants(
        parse_match_files(files_frame(spark, rows)))))
    assert got == sorted(tuple(r) for r in batch.collect())
    J.await_all(J.dedupe_landing_to_table(stream(spark, f"{scratch}/in"), f"{scratch}/first",
                                          f"{scratch}/chk2"))
    firsts = {r.match_id: r.run_dir for r in spark.read.parquet(f"{scratch}/first").collect()}
    assert len(firsts) == 7 and firsts["EUW1_1"] == "2026-04-06"


def test_match_table_merge_is_idempotent_and_order_free(spark, scratch):
    loads = spark.createDataFrame(
        [("m1", '{"a":1}', T0), ("m1", '{"a":2}', T0 + dt.timedelta(days=3)),
         ("m2", '{"b":1}', T0), (None, '{"c":1}', T0)],
        "match_id string, info string, loaded_at timestamp")
    a = MatchTable(spark, f"{scratch}/a")
    a.merge(loads.filter("info <> '{\"a\":2}'"), "b1")
    a.merge(loads.filter("info = '{\"a\":2}'"), "b2")
    a.merge(loads.filter("info = '{\"a\":2}'"), "b2")
    b = MatchTable(spark, f"{scratch}/b")
    b.merge(loads, "all")
    assert sorted(a.read().collect()) == sorted(b.read().collect())
    row = [r for r in a.read().collect() if r.match_id == "m1"][0]
    assert (row.info, row.loads) == ('{"a":2}', 2)


def test_later_loads_merge_and_repeated_ones_change_nothing(spark, scratch):
    load = lambda name, day, text: (name, text, T0 + dt.timedelta(days=day))
    frame = lambda rows: spark.createDataFrame(rows, "match_id string, info string, loaded_at timestamp")
    first = [load("m1", 0, "{}"), load("m1", 0, "{}"), load("m2", 1, None)]
    later = [*first, load("m2", 2, '{"x":1}'), load("m3", 0, "{}")]
    table = MatchTable(spark, f"{scratch}/table")
    for rows in (first, first, later, later, first):
        table.merge_new(frame(rows))
    assert {r.match_id: (r.info, r.loads) for r in table.read().collect()} == {
        "m1": ("{}", 2), "m2": ('{"x":1}', 2), "m3": ("{}", 1)}


def test_old_files_count_after_a_restart(spark, scratch):
    source, old = f"{scratch}/in", T0.timestamp()
    run = lambda: J.await_all(J.quarantine_to_table(stream(spark, source), f"{scratch}/out", f"{scratch}/chk"))
    land(spark, [file_row("{", file_name="new.json")], source, 1)
    run()
    known = set(os.listdir(source))
    land(spark, [file_row("{", file_name="old.json")], source, 1)
    for name in set(os.listdir(source)) - known:
        os.utime(os.path.join(source, name), (old - 40 * 86_400,) * 2)
    run()
    assert sorted(r.file_name for r in spark.read.parquet(f"{scratch}/out").collect()) == ["new.json", "old.json"]


def test_warehouse_stream_goes_on_after_a_restart(spark, scratch):
    source, table = f"{scratch}/in", f"{scratch}/table"
    schema = "match_id string, info string, loaded_at timestamp"
    for number, rows in enumerate(([("a", "1", T0)], [("a", "2", T0 + dt.timedelta(days=1)), ("b", "3", T0)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        J.await_all(J.warehouse_merge_stream(J.read_table_stream(spark, source, "raw_matches"), table, f"{scratch}/chk"))
        assert len([n for n in os.listdir(table) if n.startswith("batch=")]) == number + 1
    assert {r.match_id: (r.info, r.loads) for r in MatchTable(spark, table).read().collect()} == {"a": ("2", 2), "b": ("3", 1)}
