"""Parse raw match documents into typed fields.

A landed match file is one indented JSON document.  Its body is parsed once
into a variant, and every declared field is read from there by path.  So an
absent field (SQL null), an explicit JSON null and a value of the wrong JSON
type can be told apart, and a badly typed container spoils only itself.

The parsed frame, one row per file, is the common input of every raw-zone
operator: scans, quarantine, flattening, statistics and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanestat.functions.expressions import bool_leaf, int_leaf, json_object, json_values, text_leaf

_PARTICIPANT_FIELDS = ("puuid", "summonerId", "championName", "teamPosition", "teamId", "win",
                       "kills", "deaths", "assists")


def _field(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, '$.{path}', 'variant')"


def _elements(path: str, fields: tuple[str, ...]) -> str:
    """SQL for an array of the given fields; null unless the value is an array."""
    names = ", ".join(f"'{name}', {_field('e', name)}" for name in fields)
    return f"transform(try_variant_get(doc, '$.{path}', 'array<variant>'), e -> named_struct({names}))"


# The champion_present flag keeps what the quarantine rules need: an absent
# name is a defect, a null one is not.
_TYPED_PARTICIPANT = f"""
transform({_elements('info.participants', _PARTICIPANT_FIELDS)}, p -> named_struct(
  'puuid', {text_leaf('p.puuid')},
  'summoner_id', {text_leaf('p.summonerId')},
  'champion_present', p.championName IS NOT NULL,
  'champion_name', {text_leaf('p.championName')},
  'team_position', coalesce({text_leaf('p.teamPosition')}, ''),
  'team_id', {int_leaf('p.teamId')},
  'win', {bool_leaf('p.win')},
  'kills', {int_leaf('p.kills')},
  'deaths', {int_leaf('p.deaths')},
  'assists', {int_leaf('p.assists')}))
"""

_TYPED_TEAMS = f"""
transform({_elements('info.teams', ('teamId', 'win'))}, t -> named_struct(
  'team_id', {int_leaf('t.teamId')},
  'win', {bool_leaf('t.win')}))
"""

# First reason that applies; null for a valid document.
_REASON = """
CASE
  WHEN NOT parse_ok THEN 'unparseable'
  WHEN match_id IS NULL OR game_duration IS NULL OR participants IS NULL THEN 'missing_field'
  WHEN exists(participants, p -> NOT p.champion_present OR p.win IS NULL OR p.kills IS NULL
                                 OR p.deaths IS NULL OR p.assists IS NULL)
    THEN 'bad_participant'
END
"""


def parse_match_files(files: DataFrame) -> DataFrame:
    """One typed row per landed file, valid or not.

    Input columns: ``run_dir, file_name, body, size_bytes, modified_at``.
    Output adds ``parse_ok`` (the body is a JSON object), ``match_id``,
    ``game_duration``, ``game_version``, ``game_start_ms``,
    ``n_participants``, the typed ``participants`` and ``teams`` arrays and
    ``reason`` (null when the document is valid).  ``body`` is kept so that
    callers needing the text (landing, duplicate checks) can select it;
    Catalyst prunes it when unused.
    """
    leaf = lambda kind, path: F.expr(kind(_field("doc", path)))
    # The parsed values leave through a one-element generator.  A filter on them (``reason IS NULL`` above all) then can't be
    # pushed below the parse, where it would run a second time.
    parsed = files.select("run_dir", "file_name", "body", "size_bytes", "modified_at",
                          F.inline(F.array(F.struct(F.expr(json_values("body")).alias("found"))))
                          ).withColumn("doc", F.expr(json_object("found", "body")))
    fields = parsed.select(
        "run_dir", "file_name", "body", "size_bytes", "modified_at",
        F.col("doc").isNotNull().alias("parse_ok"),
        leaf(text_leaf, "metadata.matchId").alias("match_id"),
        leaf(int_leaf, "info.gameDuration").alias("game_duration"),
        leaf(text_leaf, "info.gameVersion").alias("game_version"),
        leaf(int_leaf, "info.gameStartTimestamp").alias("game_start_ms"),
        F.expr(_TYPED_PARTICIPANT).alias("participants"),
        F.expr(_TYPED_TEAMS).alias("teams"),
    ).withColumn("n_participants", F.when(F.col("participants").isNotNull(), F.size("participants"))
                 ).withColumn("reason", F.expr(_REASON))
    parsed_fields = ["parse_ok", "match_id", "game_duration", "game_version", "game_start_ms",
                     "n_participants", "participants", "teams", "reason"]
    return fields.select("run_dir", "file_name", "body", "size_bytes", "modified_at",
                         F.inline(F.array(F.struct(*parsed_fields))))
