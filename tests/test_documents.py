import json

from docs_factory import file_row, files_frame, match, participant

from lanestat.operators import documents as D
from lanestat.sources.documents import parse_match_files


def reasons(spark, rows):
    docs = parse_match_files(files_frame(spark, rows))
    return {r.file_name: r.reason for r in D.quarantine_malformed(docs).collect()}


def test_one_match_gives_ten_rows_with_patch(spark):
    docs = parse_match_files(files_frame(spark, [file_row(match())]))
    rows = D.flatten_participants(docs).collect()
    assert len(rows) == 10
    assert {r.patch for r in rows} == {"31.2"}
    assert sorted(r.participant_index for r in rows) == list(range(10))


def test_quarantine_reasons(spark):
    bad_mid = match("EUW1_3", participants=[participant("A"), participant("B", kills="n/a"),
                                             participant("C")])
    no_champ = match("EUW1_4", participants=[participant("A"), participant("B", championName=...)])
    null_champ = match("EUW1_5", participants=[participant("A"), participant(None)])
    text_win = match("EUW1_6", participants=[participant("A", win="true")])
    numeric_text = match("EUW1_7", participants=[participant("A", kills="7")])
    no_duration = match("EUW1_8", duration=...)
    text_duration = match("EUW1_9", duration="1500")
    rows = [
        file_row("", file_name="empty.json"),
        file_row('{"metadata": {"matchId": "EUW1_2"}, "info": {', file_name="truncated.json"),
        file_row(json.dumps([match("EUW1_10")]), file_name="array.json"),
        file_row('{"status": {"status_code": 429}}', file_name="error.json"),
        file_row(bad_mid), file_row(no_champ), file_row(null_champ), file_row(text_win),
        file_row(numeric_text), file_row(no_duration), file_row(text_duration),
    ]
    got = reasons(spark, rows)
    assert got == {
        "empty.json": "unparseable", "truncated.json": "unparseable",
        "array.json": "unparseable", "error.json": "missing_field",
        "EUW1_3.json": "bad_participant", "EUW1_4.json": "bad_participant",
        "EUW1_6.json": "bad_participant", "EUW1_8.json": "missing_field",
    }


def test_absent_version_and_role(spark):
    doc = match("EUW1_1", version=..., participants=[participant("A", teamPosition=...),
                                                     participant("B", role=None)])
    docs = parse_match_files(files_frame(spark, [file_row(doc)]))
    rows = D.flatten_participants(docs).collect()
    assert {r.patch for r in rows} == {"0.0"}
    assert {r.team_position for r in rows} == {""}


def test_filter_keeps_exactly_900_and_drops_remakes(spark):
    rows = [file_row(match("EUW1_1", duration=900)), file_row(match("EUW1_2", duration=899)),
            file_row(match("EUW1_3", participants=[participant("A", role="")]))]
    valid = D.filter_valid(D.flatten_participants(parse_match_files(files_frame(spark, rows))))
    assert {r.match_id for r in valid.collect()} == {"EUW1_1"}


def test_gate_counts_files_and_passes_exactly_ten_percent(spark):
    good = [file_row(match(f"EUW1_{i}"), run_dir="a") for i in range(9)]
    ten = good + [file_row("", run_dir="a", file_name="z.json")]
    eleven = [file_row(match(f"EUW1_{i}"), run_dir="b") for i in range(8)] + \
        [file_row("", run_dir="b", file_name="z.json")] * 1 + \
        [file_row("{", run_dir="b", file_name="y.json")]
    gate = {r.run_dir: (r.files, r.malformed, r.passed)
            for r in D.malformed_gate(parse_match_files(files_frame(spark, ten + eleven))).collect()}
    assert gate["a"] == (10, 1, True)
    assert gate["b"] == (10, 2, False)


def test_one_good_many_corrupt_fails_gate(spark):
    rows = [file_row(match())] + [file_row("{", file_name=f"c{i}.json") for i in range(10)]
    gate = D.malformed_gate(parse_match_files(files_frame(spark, rows))).collect()[0]
    assert not gate.passed


def test_team_consistency(spark):
    ok = match("EUW1_1")
    wrong = match("EUW1_2", teams=[{"teamId": 100, "win": False}, {"teamId": 200, "win": True}])
    rows = {r.match_id: r for r in D.team_consistency_check(
        parse_match_files(files_frame(spark, [file_row(ok), file_row(wrong)]))).collect()}
    assert rows["EUW1_1"].ok and rows["EUW1_1"].players_100 == 5
    assert not rows["EUW1_2"].agree and not rows["EUW1_2"].ok


def test_dedupe_picks_latest_copy(spark):
    import datetime as dt
    t = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    rows = [file_row(match("EUW1_1"), run_dir="2026-04-06", modified=t),
            file_row(match("EUW1_1"), run_dir="2026-04-13", modified=t + dt.timedelta(days=7))]
    out = D.dedupe_match_documents(parse_match_files(files_frame(spark, rows))).collect()
    assert [(r.run_dir, r.copies) for r in out] == [("2026-04-13", 2)]
