"""Erase one player from the landed tables.

Rows about the player go.  Documents that other players share stay, with the
player's ids and names blanked in their text, so that malformed documents are
cleaned as well and every statistic about champions stays as it is.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that say whom a row is about, by table.
OWNER_COLUMNS = {
    "ladder_entries": ["puuid", "summoner_id"],
    "summoner_lookups": ["puuid", "summoner_id"],
    "match_history": ["puuid"],
    "api_requests": ["target"],
}
# Columns with texts in which many players stand, by table.
TEXT_COLUMNS = {"match_files": "body", "raw_matches": "info", "state_files": "body"}
# Fields of a match participant that hold a name.
NAME_FIELDS = ["summonerName", "riotIdGameName", "riotIdTagline"]
# The ids stand in the text of the plan. A player has a handful; more of them mean that ids of
# many players were linked by mistake, and erasing them all would be worse than stopping.
MAX_IDS = 1000

# The inside of a JSON string. Possessive, so that long texts need no stack.
_INSIDE = r'(?:[^"\\]|\\.)*+'
# Text between two braces that stand outside strings; the last string may lack its end.
_BETWEEN_BRACES = rf'(?s)(?:"{_INSIDE}"?|[^"{{}}])++|[{{}}]'
_NAMES = rf'(?s)("(?:{"|".join(NAME_FIELDS)})"\s*:\s*"){_INSIDE}'


class TooManyIds(RuntimeError):
    """More ids are linked to the player than one player can have."""


def player_ids(ladder: DataFrame, groups: DataFrame, summoner_name: str) -> list[str]:
    """Every id of the players who bore ``summoner_name`` on the ladder.

    ``groups`` comes from :func:`lanestat.operators.identities.player_identity_groups`.
    """
    named = (ladder.filter(F.col("summoner_name") == F.lit(summoner_name))
             .select(F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("id"))
                                        for c in ("puuid", "summoner_id")])))
             .filter(F.col("id") != "").distinct())
    players = groups.join(named, ["kind", "id"], "left_semi").select("player").distinct()
    found = (groups.join(players, "player", "left_semi").select("id").union(named.select("id"))
             .distinct().limit(MAX_IDS + 1).collect())
    if len(found) > MAX_IDS:
        raise TooManyIds(f"more than {MAX_IDS} ids are linked to the player")
    return sorted(row[0] for row in found)


def holds_id(text: Column, ids: list[str]) -> Column:
    """Whether ``text`` contains one of ``ids``; false for null."""
    return F.coalesce(reduce(Column.__or__, [F.contains(text, F.lit(i)) for i in ids], F.lit(False)), F.lit(False))


def _any_of(ids: list[str]) -> str:
    # Longest first: an id may begin like a longer one.
    return "(?:" + "|".join(re.escape(i) for i in sorted(ids, key=len, reverse=True)) + ")"


def blank_participant(text: Column, ids: list[str]) -> Column:
    """Blank ``ids`` in a match document, and the names in the same JSON object."""
    found = _any_of(ids)
    parts = F.regexp_extract_all(text, F.lit(_BETWEEN_BRACES), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(
        holds_id(part, ids), F.regexp_replace(F.regexp_replace(part, _NAMES, "$1"), found, "")).otherwise(part)), "")


def drop_cache_entries(text: Column, ids: list[str]) -> Column:
    """Drop the entries of an identity cache whose key or value is one of ``ids``,
    each with one comma; blank ids that stand elsewhere in a broken text."""
    found = _any_of(ids)
    entry = rf'(?:"{found}"\s*:\s*"[^"]*"|"[^"]*"\s*:\s*"{found}")'
    return F.regexp_replace(F.regexp_replace(text, rf",\s*{entry}|{entry}\s*,\s*|{entry}", ""), found, "")


def erase(table: DataFrame, name: str, ids: list[str], summoner_name: str) -> DataFrame:
    """``table`` with cleaned texts and two more columns: ``_removed`` marks rows
    that must go, ``_redacted`` rows whose text was changed."""
    if name in OWNER_COLUMNS:
        about = reduce(Column.__or__, [F.coalesce(F.col(c).isin(ids), F.lit(False)) for c in OWNER_COLUMNS[name]])
        if name == "ladder_entries":
            about |= F.col("summoner_name").eqNullSafe(F.lit(summoner_name))
        return table.withColumns({"_removed": about, "_redacted": F.lit(False)})
    column = TEXT_COLUMNS[name]
    text = F.col(column)
    marked = table.withColumns({"_removed": F.lit(False), "_redacted": holds_id(text, ids)})
    if not ids:
        return marked
    clean = drop_cache_entries if name == "state_files" else blank_participant
    cleaned = marked.withColumn(column, F.when(F.col("_redacted"), clean(text, ids)).otherwise(text))
    if name == "match_files":
        cleaned = cleaned.withColumn("size_bytes", F.when(F.col("_redacted"), F.octet_length(text).cast("long"))
                                     .otherwise(F.col("size_bytes")))
    return cleaned
