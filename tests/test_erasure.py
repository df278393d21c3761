"""Erasing a player.  All ids, names and broken texts here are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lanestat.operators import erasure as E
from lanestat.operators import identities as I
from lanestat.plans import erasure
from lanestat.sources.tables import TABLE_SCHEMAS, table_path

IDS = ["p.1", "p.1+long", "s1"]


def cleaned(spark, clean, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in frame.orderBy("i").select(clean(F.col("t"), IDS)).collect()]


@pytest.mark.parametrize("indent", [None, 2])
def test_only_the_players_own_names_are_blanked(spark, indent):
    doc = {"metadata": {"participants": ["p.1+long", "pX1"]}, "info": {"gameName": "g", "participants": [
        {"puuid": "p.1+long", "summonerId": "s1", "summonerName": 'a "}{ \\', "kills": 1},
        {"summonerName": "earlier", "riotIdGameName": "r", "puuid": "p.1"},
        {"puuid": "pX1", "summonerName": "other {p", "championName": "é"}]}}
    text = json.dumps(doc, indent=indent, ensure_ascii=False)
    doc["metadata"]["participants"][0] = ""
    doc["info"]["participants"][0] |= {"puuid": "", "summonerId": "", "summonerName": ""}
    doc["info"]["participants"][1] |= {"puuid": "", "summonerName": "", "riotIdGameName": ""}
    assert cleaned(spark, E.blank_participant, [text]) == [json.dumps(doc, indent=indent, ensure_ascii=False)]


def test_broken_and_very_long_documents(spark):
    long = '{"a": "' + "x{\\\"" * 300_000 + '", "b": ' + "[1, 2], " * 100_000
    assert cleaned(spark, E.blank_participant, [
        '{"puuid": "s1", "summonerName": "unfinis', '}}"s1', "", None, long + '{"puuid": "s1"}', 's1 \\']) == [
        '{"puuid": "", "summonerName": "', '}}"', "", None, long + '{"puuid": ""}', ' \\']


def test_cache_entries_go_with_one_comma(spark):
    assert cleaned(spark, E.drop_cache_entries, [
        '{"s1": "a", "b": "c"}', '{"b": "c", "x": "p.1"}', '{"b": "c", "s1": "p.1", "d": "e"}',
        '{"s1": "p.1", "x": "p.1+long"}', '{"b": "c", "s1": "p']) == [
        '{"b": "c"}', '{"b": "c"}', '{"b": "c", "d": "e"}', '{}', '{"b": "c", "": "p']


def test_ids_come_from_the_name_and_all_linked_ids(spark):
    spark_groups = I.player_identity_groups(spark.createDataFrame(
        [("s1", "p1"), ("s2", "p1"), ("s2", "p2"), ("s3", "p3"), (None, "s1")], "summoner_id string, puuid string"))
    ladder = spark.createDataFrame([("n", "s1", None), ("n", "", "new"), ("N", "s3", "p3"), (None, "s3", None)],
                                   "summoner_name string, summoner_id string, puuid string")
    assert E.player_ids(ladder, spark_groups, "n") == ["new", "p1", "p2", "s1", "s2"]
    assert E.player_ids(ladder, spark_groups, "nobody") == []


def test_empty_tables(spark, scratch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(f"{scratch}/in", name))
    assert {tuple(r)[1:] for r in erasure.erase_player(spark, f"{scratch}/in", output=f"{scratch}/out").collect()} == {(0, 0, 0)}
