"""Files whose JSON is not what it should be, and runs that land twice."""

import json

import pytest
from docs_factory import file_row, files_frame, match, participant
from lanestat.plans import jobs
from lanestat.sources.documents import parse_match_files

GOOD = match("EUW1_5", participants=[participant("Fox")])


def changed(**info):
    return {**GOOD, "info": {**GOOD["info"], **info}}


@pytest.mark.parametrize("body, parse_ok, reason", [
    (GOOD, True, None),
    (json.dumps(GOOD) + " trailing", False, "unparseable"),
    (json.dumps(GOOD) + json.dumps(GOOD), False, "unparseable"),
    (json.dumps([GOOD]), False, "unparseable"),
    ("", False, "unparseable"), ("null", False, "unparseable"), (json.dumps(GOOD)[:-9], False, "unparseable"),
    (changed(participants={"0": participant("Fox")}), True, "missing_field"),
    (changed(participants="none"), True, "missing_field"),
    ({**GOOD, "metadata": "EUW1_5"}, True, "missing_field"),
    ({**GOOD, "info": []}, True, "missing_field"),
    (changed(participants=[participant("Fox"), 7]), True, "bad_participant"),
    (changed(participants=[participant("Fox", kills="many")]), True, "bad_participant"),
    (changed(teams="none"), True, None), (changed(participants=[]), True, None),
])
def test_reason_of_each_defect(spark, body, parse_ok, reason):
    text = body if isinstance(body, str) else json.dumps(body, indent=1)
    row = parse_match_files(files_frame(spark, [file_row(text)])).first()
    assert (row.parse_ok, row.reason) == (parse_ok, reason)


def test_gate_stops_before_anything_is_written(spark, scratch, tmp_path):
    files = files_frame(spark, [file_row(GOOD), file_row("{")])
    with pytest.raises(jobs.GateFailed):
        jobs.run_report(spark, files, f"{scratch}/out", jobs.report_time(jobs.dt.date(2026, 4, 6)))
    with pytest.raises(jobs.NoValidRows):
        short = files_frame(spark, [file_row(match("EUW1_6", duration=60))])
        jobs.run_report(spark, short, f"{scratch}/out", jobs.report_time(jobs.dt.date(2026, 4, 6)))
    assert not (tmp_path / "out").exists()


def test_a_second_run_of_the_day_adds_to_the_first(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    landed = jobs.incremental_ingest(spark, tables, output=f"{scratch}/crawl").where("landed").count()
    payloads = lambda: spark.read.parquet(f"{scratch}/crawl/raw").count()
    assert landed and payloads() == landed
    assert jobs.incremental_ingest(spark, tables, output=f"{scratch}/crawl").where("landed").count() == 0
    assert payloads() == landed
