"""Builders of small, made-up match documents for tests.

Every document here is invented for the tests; names and ids are not real.
"""

from __future__ import annotations

import datetime as dt
import json

ROLES = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]


def participant(champion="Aatrox", role="TOP", team=100, win=True, kills=1, deaths=1,
                assists=1, puuid=None, **extra):
    p = {"puuid": puuid or f"p-{champion}-{team}", "championName": champion, "teamPosition": role,
         "teamId": team, "win": win, "kills": kills, "deaths": deaths, "assists": assists}
    p.update(extra)
    return {k: v for k, v in p.items() if v is not ...}


def match(match_id="EUW1_1", duration=1500, version="31.2.80.4", participants=None,
          teams=None, start_ms=1774873093969, **info_extra):
    if participants is None:
        participants = ([participant(f"Blue{i}", r, 100, True) for i, r in enumerate(ROLES)]
                        + [participant(f"Red{i}", r, 200, False) for i, r in enumerate(ROLES)])
    info = {"gameDuration": duration, "gameVersion": version, "gameStartTimestamp": start_ms,
            "participants": participants,
            "teams": teams if teams is not None else [{"teamId": 100, "win": True},
                                                      {"teamId": 200, "win": False}]}
    info.update(info_extra)
    info = {k: v for k, v in info.items() if v is not ...}
    return {"metadata": {"matchId": match_id}, "info": info}


def file_row(body, run_dir="2026-04-06", file_name=None, modified=None):
    if not isinstance(body, str):
        text = json.dumps(body, indent=2)
        name = file_name or f"{body['metadata'].get('matchId', 'x')}.json"
    else:
        text = body
        name = file_name or "broken.json"
    modified = modified or dt.datetime(2026, 4, 6, 7, 0, tzinfo=dt.timezone.utc)
    return (run_dir, name, text, len(text.encode()), modified)


FILES_SCHEMA = ("run_dir string, file_name string, body string, size_bytes bigint, "
                "modified_at timestamp")


def files_frame(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)
