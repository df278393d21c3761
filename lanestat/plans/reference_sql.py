"""Independent statements of what the queries return, as DuckDB SQL.

Each constant states one query's result over the landed tables registered
as views under their own names.  They share no code with the Spark plans
(JSON is read with DuckDB's own functions), so tests compare the two.
"""

from __future__ import annotations

# Integer leaf of a JSON path: an integer number or integer-valued text.
def _int(doc: str, path: str) -> str:
    v = f"json_extract_string({doc}, '{path}')"
    return f"(CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END)"


def _bad_participant(p: str) -> str:
    ints = " OR ".join(f"{_int(p, '$.' + k)} IS NULL" for k in ("kills", "deaths", "assists"))
    return (f"(json_type({p}) IS DISTINCT FROM 'OBJECT' "
            f"OR json_type({p}, '$.championName') IS NULL "
            f"OR json_type({p}, '$.win') IS DISTINCT FROM 'BOOLEAN' OR {ints})")


# Parsed documents, one row per landed file, with the quarantine reason.
DOCUMENTS_CTE = f"""
parsed AS (
  SELECT run_dir, file_name, body, size_bytes, modified_at,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM match_files
),
docs AS (
  SELECT run_dir, file_name, body, size_bytes, modified_at, j, j IS NOT NULL AS parse_ok,
         json_extract_string(j, '$.metadata.matchId') AS match_id,
         {_int('j', '$.info.gameDuration')} AS game_duration,
         json_extract_string(j, '$.info.gameVersion') AS game_version,
         CASE WHEN json_type(j, '$.info.participants') = 'ARRAY'
              THEN json_array_length(j, '$.info.participants')::INT END AS n_participants,
         CASE WHEN json_type(j, '$.info.participants') = 'ARRAY'
              THEN json_extract(j, '$.info.participants[*]') END AS parts
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN NOT parse_ok THEN 'unparseable'
         WHEN match_id IS NULL OR game_duration IS NULL OR parts IS NULL THEN 'missing_field'
         WHEN list_bool_or(list_transform(parts, lambda p: {_bad_participant('p')}))
           THEN 'bad_participant'
    END AS reason
  FROM docs
),
participants AS (
  SELECT c.run_dir, c.file_name, (u.i - 1)::INT AS participant_index, c.match_id,
         json_extract_string(c.parts[u.i], '$.championName') AS champion_name,
         coalesce(json_extract_string(c.parts[u.i], '$.teamPosition'), '') AS team_position,
         json_extract_string(c.parts[u.i], '$.win') = 'true' AS win,
         {_int('c.parts[u.i]', '$.kills')} AS kills,
         {_int('c.parts[u.i]', '$.deaths')} AS deaths,
         {_int('c.parts[u.i]', '$.assists')} AS assists,
         c.game_duration,
         coalesce(array_to_string(string_split(c.game_version, '.')[1:2], '.'), '0.0') AS patch,
         json_extract_string(c.parts[u.i], '$.puuid') AS puuid,
         {_int('c.parts[u.i]', '$.teamId')} AS team_id,
         json_extract_string(c.parts[u.i], '$.summonerId') AS summoner_id,
         {_int('c.j', '$.info.gameStartTimestamp')} AS game_start_ms
  FROM classified c, LATERAL (SELECT unnest(generate_series(1, len(c.parts))) AS i) u
  WHERE c.reason IS NULL
),
valid AS (
  SELECT * FROM participants WHERE game_duration >= 900 AND team_position <> ''
)"""

_STATS_CTE = """
totals AS (SELECT patch, count(DISTINCT match_id) AS patch_matches FROM valid GROUP BY patch),
stats AS (
  SELECT s.champion_name, s.team_position, s.patch, s.games_played, s.wins,
         s.wins / s.games_played AS win_rate, s.games_played / t.patch_matches AS pick_rate,
         (s.k + s.a)::DOUBLE / greatest(s.d, 1) AS avg_kda, s.k, s.d, s.a, t.patch_matches
  FROM (SELECT champion_name, team_position, patch, count(*) AS games_played,
               count(*) FILTER (WHERE win) AS wins, sum(kills) AS k, sum(deaths) AS d,
               sum(assists) AS a
        FROM valid WHERE champion_name IS NOT NULL
        GROUP BY champion_name, team_position, patch) s
  JOIN totals t USING (patch)
),
ordered_patches AS (
  SELECT patch, TRY_CAST(split_part(patch, '.', 1) AS INT) AS major,
         TRY_CAST(split_part(patch, '.', 2) AS INT) AS minor
  FROM (SELECT DISTINCT patch FROM stats)
  WHERE regexp_full_match(split_part(patch, '.', 1), '[0-9]+')
    AND regexp_full_match(substr(patch, strpos(patch, '.') + 1), '[0-9]+')
    AND strpos(patch, '.') > 0
),
cur AS (SELECT patch FROM ordered_patches ORDER BY major DESC, minor DESC, patch DESC LIMIT 1),
eligible AS (SELECT * FROM stats WHERE patch = (SELECT patch FROM cur) AND games_played >= 10),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_position
                               ORDER BY win_rate DESC, champion_name ASC)::INT AS rank
  FROM eligible WHERE team_position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SCAN_MATCH_FILES_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, file_name, parse_ok, CASE WHEN parse_ok THEN match_id END AS match_id,
       game_duration, game_version, n_participants FROM docs"""

QUARANTINE_MALFORMED_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, file_name, reason FROM classified WHERE reason IS NOT NULL"""

MALFORMED_GATE_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, count(*) AS files, count(reason) AS malformed,
       count(reason) * 10 <= count(*) AS passed
FROM classified GROUP BY run_dir"""

QUARANTINE_SUMMARY_SQL = _with(DOCUMENTS_CTE) + """
SELECT c.run_dir, c.reason, count(*) AS files, count(*) / any_value(f.n) AS share
FROM classified c JOIN (SELECT run_dir, count(*) AS n FROM match_files GROUP BY run_dir) f
  USING (run_dir)
WHERE c.reason IS NOT NULL GROUP BY c.run_dir, c.reason"""

RAW_ZONE_INVENTORY_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files, count(reason) AS malformed,
       count(reason) * 10 <= count(*) AS passed,
       regexp_full_match(run_dir, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS date_shaped,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM classified GROUP BY run_dir"""

FLATTEN_PARTICIPANTS_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, file_name, participant_index, match_id, champion_name, team_position, win,
       kills, deaths, assists, game_duration, patch FROM participants"""

FILTER_VALID_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, file_name, participant_index, match_id, champion_name, team_position, win,
       kills, deaths, assists, game_duration, patch FROM valid"""

PARTICIPANT_STORE_REFRESH_SQL = _with(DOCUMENTS_CTE) + """,
counted AS (
  SELECT run_dir, modified_at > TIMESTAMPTZ '2026-07-20 08:00:00+00' AS is_new,
         CASE WHEN reason IS NULL THEN n_participants ELSE 0 END AS n
  FROM classified
)
SELECT run_dir, CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action,
       count(*) AS files, count(*) FILTER (WHERE is_new) AS new_files,
       coalesce(sum(n) FILTER (WHERE NOT is_new), 0)::BIGINT AS rows_before, sum(n)::BIGINT AS rows_after
FROM counted GROUP BY run_dir"""

# Exact counts; the query's are estimates.
UNIQUE_COUNTS_OVER_RUNS_SQL = _with(DOCUMENTS_CTE) + """,
runs AS (SELECT DISTINCT run_dir FROM match_files WHERE regexp_full_match(run_dir, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT a.run_dir AS from_run, b.run_dir AS to_run, count(DISTINCT r.run_dir) AS runs, count(DISTINCT match_id) AS matches,
       count(DISTINCT nullif(puuid, '')) AS players
FROM runs a JOIN runs b ON a.run_dir <= b.run_dir JOIN runs r ON r.run_dir BETWEEN a.run_dir AND b.run_dir
LEFT JOIN valid v ON v.run_dir = r.run_dir
GROUP BY ALL"""

DERIVE_PATCH_SQL = _with(DOCUMENTS_CTE) + """
SELECT run_dir, file_name, match_id, game_version, patch,
       CASE WHEN ok THEN TRY_CAST(split_part(patch, '.', 1) AS INT) END AS major,
       CASE WHEN ok THEN TRY_CAST(substr(patch, strpos(patch, '.') + 1) AS INT) END AS minor
FROM (SELECT *, strpos(patch, '.') > 0
                AND regexp_full_match(split_part(patch, '.', 1), '[0-9]+')
                AND regexp_full_match(substr(patch, strpos(patch, '.') + 1), '[0-9]+') AS ok
      FROM (SELECT run_dir, file_name, match_id, game_version,
                   coalesce(array_to_string(string_split(game_version, '.')[1:2], '.'), '0.0')
                     AS patch
            FROM classified WHERE reason IS NULL))"""

PATCH_MATCH_COUNTS_SQL = _with(DOCUMENTS_CTE) + """
SELECT patch, count(DISTINCT match_id) AS patch_matches FROM valid GROUP BY patch"""

CHAMPION_STATS_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT champion_name, team_position, patch, games_played, wins, win_rate, pick_rate, avg_kda
FROM stats"""

CURRENT_PATCH_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + "\nSELECT patch FROM cur"

ELIGIBLE_STATS_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT champion_name, team_position, patch, games_played, wins, win_rate, pick_rate, avg_kda
FROM eligible"""

TOP_PER_ROLE_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT team_position, rank, champion_name, games_played, win_rate, pick_rate, avg_kda
FROM ranked WHERE rank <= 2"""

RANKED_BY_ROLE_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT team_position, rank, champion_name, games_played, wins, win_rate, pick_rate, avg_kda
FROM ranked"""

META_SUMMARY_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT (SELECT patch FROM cur) AS patch, 'EUW' AS region, ['CHALLENGER', 'GRANDMASTER'] AS tiers,
       (SELECT count(DISTINCT match_id) FROM valid) AS total_matches,
       (SELECT count(DISTINCT champion_name) FROM stats WHERE patch = (SELECT patch FROM cur))
         AS total_champions_tracked,
       '2026-07-27T12:00:00Z' AS last_updated"""

CHAMPION_ROLE_SHARE_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT champion_name, patch, team_position, games_played,
       sum(games_played) OVER (PARTITION BY champion_name, patch)::BIGINT AS champion_games,
       games_played / sum(games_played) OVER (PARTITION BY champion_name, patch) AS role_share
FROM stats"""

LEADERBOARDS_PER_PATCH_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT patch, team_position, rank, champion_name, games_played, win_rate, pick_rate, avg_kda
FROM (SELECT *, row_number() OVER (PARTITION BY patch, team_position
                                   ORDER BY win_rate DESC, champion_name)::INT AS rank
      FROM stats WHERE games_played >= 10
        AND team_position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'))
WHERE rank <= 2"""

PATCH_TREND_SQL = _with(DOCUMENTS_CTE, _STATS_CTE) + """
SELECT champion_name, team_position, patch, prev_patch, win_rate,
       win_rate - prev_win AS delta_win_rate, pick_rate, pick_rate - prev_pick AS delta_pick_rate
FROM (SELECT s.*, o.major, o.minor,
             lag(s.patch) OVER w AS prev_patch, lag(s.win_rate) OVER w AS prev_win,
             lag(s.pick_rate) OVER w AS prev_pick
      FROM stats s JOIN ordered_patches o USING (patch)
      WHERE s.games_played >= 10 AND s.patch <> '0.0'
      WINDOW w AS (PARTITION BY s.champion_name, s.team_position
                   ORDER BY o.major, o.minor, s.patch))"""

TEAM_CONSISTENCY_CHECK_SQL = _with(DOCUMENTS_CTE) + """,
teams AS (
  SELECT run_dir, file_name, match_id, parts,
         coalesce(json_extract(j, '$.info.teams[*]'), []) AS tl
  FROM classified WHERE reason IS NULL
)
SELECT run_dir, file_name, match_id,
       len(list_filter(parts, lambda p: json_extract_string(p, '$.teamId') = '100'))::INT
         AS players_100,
       len(list_filter(parts, lambda p: json_extract_string(p, '$.teamId') = '200'))::INT
         AS players_200,
       len(list_filter(tl, lambda t: json_type(t, '$.win') = 'BOOLEAN'
                                      AND json_extract_string(t, '$.win') = 'true'))::INT
         AS winners,
       coalesce(list_bool_and(list_transform(parts, lambda p: coalesce(
         json_extract_string(list_filter(tl, lambda t: json_extract_string(t, '$.teamId')
                                               = json_extract_string(p, '$.teamId'))[1], '$.win')
         = json_extract_string(p, '$.win'), false))), true) AS agree
FROM teams"""
TEAM_CONSISTENCY_CHECK_SQL = f"""
SELECT *, players_100 = 5 AND players_200 = 5 AND winners = 1 AND agree AS ok
FROM ({TEAM_CONSISTENCY_CHECK_SQL})"""

DEDUPE_MATCH_DOCUMENTS_SQL = _with(DOCUMENTS_CTE) + """
SELECT match_id, arg_max(run_dir, (modified_at, run_dir, file_name)) AS run_dir,
       arg_max(file_name, (modified_at, run_dir, file_name)) AS file_name,
       max(modified_at) AS modified_at, count(*) AS copies
FROM classified WHERE reason IS NULL GROUP BY match_id"""

DUPLICATE_LANDINGS_SQL = _with(DOCUMENTS_CTE) + """
SELECT match_id, count(*) AS copies, list_sort(list(DISTINCT run_dir)) AS run_dirs,
       count(DISTINCT body) = 1 AS same_body
FROM classified WHERE reason IS NULL GROUP BY match_id HAVING count(*) >= 2"""

PLAYER_CHAMPION_STATS_SQL = _with(DOCUMENTS_CTE) + """,
chosen AS (
  SELECT arg_max(run_dir, (modified_at, run_dir, file_name)) AS run_dir,
         arg_max(file_name, (modified_at, run_dir, file_name)) AS file_name
  FROM classified WHERE reason IS NULL GROUP BY match_id
)
SELECT puuid, champion_name, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths, sum(assists)::BIGINT AS assists,
       (sum(kills) + sum(assists))::DOUBLE / greatest(sum(deaths), 1) AS kda
FROM valid JOIN chosen USING (run_dir, file_name)
WHERE puuid IS NOT NULL AND champion_name IS NOT NULL
GROUP BY puuid, champion_name"""

# Participant rows that count, each match from one of its files.
_ONCE_CTE = """
chosen AS (
  SELECT arg_max(run_dir, (modified_at, run_dir, file_name)) AS run_dir,
         arg_max(file_name, (modified_at, run_dir, file_name)) AS file_name
  FROM classified WHERE reason IS NULL GROUP BY match_id
),
once AS (SELECT valid.* FROM valid JOIN chosen USING (run_dir, file_name))"""

PATCH_MATCHUP_MATRIX_SQL = _with(DOCUMENTS_CTE, _ONCE_CTE) + """
SELECT a.patch, a.team_position, a.champion_name, b.champion_name AS opponent_name, count(*) AS games,
       count(*) FILTER (WHERE a.win) AS wins, count(*) FILTER (WHERE a.win) / count(*) AS win_rate
FROM once a JOIN once b ON a.match_id = b.match_id AND a.team_position = b.team_position AND a.team_id <> b.team_id
WHERE a.champion_name IS NOT NULL AND b.champion_name IS NOT NULL
GROUP BY a.patch, a.team_position, a.champion_name, b.champion_name"""

CHAMPION_DUO_SYNERGY_SQL = _with(DOCUMENTS_CTE, _ONCE_CTE) + """,
alone AS (
  SELECT patch, champion_name, team_position, count(*) FILTER (WHERE win) / count(*) AS win_rate
  FROM once WHERE champion_name IS NOT NULL GROUP BY ALL
),
duos AS (
  SELECT a.patch, a.champion_name AS champion_a, a.team_position AS role_a, b.champion_name AS champion_b,
         b.team_position AS role_b, count(*) AS games, count(*) FILTER (WHERE a.win AND b.win) AS wins
  FROM once a JOIN once b ON a.match_id = b.match_id AND a.team_id = b.team_id
   AND (a.champion_name, a.team_position, a.participant_index) < (b.champion_name, b.team_position, b.participant_index)
  WHERE a.champion_name IS NOT NULL AND b.champion_name IS NOT NULL
  GROUP BY ALL
)
SELECT d.*, d.wins / d.games AS win_rate, d.wins / d.games - (x.win_rate + y.win_rate) / 2 AS synergy
FROM duos d
JOIN alone x ON x.patch = d.patch AND x.champion_name = champion_a AND x.team_position = role_a
JOIN alone y ON y.patch = d.patch AND y.champion_name = champion_b AND y.team_position = role_b"""

TIER_META_REPORT_SQL = _with(DOCUMENTS_CTE, _ONCE_CTE) + """,
entries AS (
  SELECT o.run_dir, o.file_name, o.participant_index, l.fetched_at, l.entry_seq, coalesce(l.tier, l.request_tier) AS tier
  FROM once o JOIN ladder_entries l ON o.puuid = l.puuid AND o.puuid <> ''
  WHERE epoch_us(l.fetched_at) <= o.game_start_ms * 1000
  UNION ALL
  SELECT o.run_dir, o.file_name, o.participant_index, l.fetched_at, l.entry_seq, coalesce(l.tier, l.request_tier)
  FROM once o JOIN ladder_entries l ON o.summoner_id = l.summoner_id AND o.summoner_id <> ''
  WHERE epoch_us(l.fetched_at) <= o.game_start_ms * 1000
),
held AS (
  SELECT run_dir, file_name, participant_index, arg_max(tier, (fetched_at, entry_seq)) AS tier FROM entries GROUP BY ALL
)
SELECT coalesce(h.tier, 'NONE') AS tier, champion_name, team_position, patch, count(*) AS games,
       count(*) FILTER (WHERE win) AS wins, count(*) FILTER (WHERE win) / count(*) AS win_rate,
       (sum(kills) + sum(assists))::DOUBLE / greatest(sum(deaths), 1) AS avg_kda
FROM once LEFT JOIN held h USING (run_dir, file_name, participant_index)
WHERE champion_name IS NOT NULL GROUP BY coalesce(h.tier, 'NONE'), champion_name, team_position, patch"""

PLAYER_ROLE_HISTORY_SQL = _with(DOCUMENTS_CTE, _ONCE_CTE) + """,
played AS (
  SELECT *, TRY_CAST(split_part(patch, '.', 1) AS INT) AS major, TRY_CAST(split_part(patch, '.', 2) AS INT) AS minor
  FROM once WHERE puuid <> '' AND patch <> '0.0' AND regexp_full_match(patch, '[0-9]+\\.[0-9]+')
),
on_ladder AS (
  SELECT DISTINCT puuid FROM played
  WHERE puuid IN (SELECT puuid FROM ladder_entries WHERE puuid <> '')
     OR summoner_id IN (SELECT summoner_id FROM ladder_entries WHERE summoner_id <> '')
),
roles AS (
  SELECT puuid, patch, major, minor, team_position, count(*) AS games
  FROM played WHERE puuid IN (SELECT puuid FROM on_ladder) GROUP BY ALL
),
mains AS (
  SELECT puuid, patch, major, minor, sum(games) AS patch_games, first(team_position ORDER BY games DESC,
           coalesce(list_position(['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'], team_position), 9), team_position) AS main_role
  FROM roles GROUP BY ALL
),
turns AS (
  SELECT *, lag(main_role) OVER (PARTITION BY puuid ORDER BY major, minor) AS prev_main_role FROM mains
)
SELECT puuid, patch, r.team_position, r.games, r.games / t.patch_games AS role_share, main_role, prev_main_role,
       main_role <> prev_main_role AS role_swap
FROM roles r JOIN turns t USING (puuid, patch)"""

REQUEST_OUTCOME_SUMMARY_SQL = """
SELECT run_date, endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status NOT IN (200, 404)) AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried, sum(attempts)::BIGINT AS attempts_total
FROM api_requests GROUP BY run_date, endpoint"""

FAILED_PLAYER_TAGS_SQL = """
SELECT f.run_date, f.tag, f.failures, p.players_in_run
FROM (SELECT run_date, left(sha256(target), 8) AS tag, count(*) AS failures
      FROM api_requests WHERE endpoint = 'match_ids' AND status <> 200 GROUP BY ALL) f
JOIN (SELECT run_date, count(DISTINCT target) AS players_in_run
      FROM api_requests WHERE endpoint = 'match_ids' GROUP BY run_date) p USING (run_date)"""

LADDER_TIER_HISTORY_SQL = """
WITH e AS (
  SELECT coalesce(nullif(puuid, ''), nullif(summoner_id, '')) AS player, run_date,
         arg_max(coalesce(tier, request_tier), entry_seq) AS tier,
         arg_max(league_points, entry_seq) AS league_points
  FROM ladder_entries
  WHERE coalesce(nullif(puuid, ''), nullif(summoner_id, '')) IS NOT NULL
  GROUP BY ALL
)
SELECT player, run_date, tier, league_points,
       lag(run_date) OVER w AS prev_run_date,
       CASE WHEN lag(run_date) OVER w IS NOT NULL
            THEN tier IS DISTINCT FROM lag(tier) OVER w END AS tier_changed,
       CASE WHEN lag(run_date) OVER w IS NOT NULL
            THEN league_points - lag(league_points) OVER w END AS lp_delta
FROM e WINDOW w AS (PARTITION BY player ORDER BY run_date)"""

_AS_OF = "TIMESTAMPTZ '2026-07-27 06:00:00+00'"

UNION_ROSTERS_SQL = """
SELECT entry_seq, nullif(summoner_id, '') AS summoner_id, nullif(puuid, '') AS puuid,
       summoner_name, coalesce(tier, request_tier) AS tier, league_points
FROM ladder_entries
WHERE run_date = DATE '2026-07-27' AND request_tier IN ('CHALLENGER', 'GRANDMASTER')"""

HISTORY_WINDOW_SQL = f"""
SELECT puuid, match_id, queue_id, game_start, listed_at FROM match_history
WHERE queue_id = 420 AND game_start >= {_AS_OF} - INTERVAL 7 DAY AND game_start <= {_AS_OF}"""

_LEDGER_CTE = """
ledger_snap AS (
  SELECT path, arg_max(body, written_at) AS body FROM state_files
  WHERE path LIKE '%/processed_matches.json' AND written_at <= {as_of} GROUP BY path
),
ledger AS (
  SELECT DISTINCT unnest(CASE WHEN json_type(body::JSON) = 'ARRAY'
                              THEN json_extract_string(body, '$[*]')
                              ELSE json_keys(body) END) AS match_id
  FROM ledger_snap
)"""

_CACHE_CTE = f"""
cache_snap AS (
  SELECT path, arg_max(body, written_at) AS body, max(written_at) AS written_at FROM state_files
  WHERE path LIKE '%/puuids.json' AND written_at <= {_AS_OF} GROUP BY path
),
cache_rows AS (
  SELECT path, written_at, unnest(json_keys(body)) AS summoner_id, body FROM cache_snap
),
cache AS (
  SELECT summoner_id,
         arg_max(json_extract_string(body, '$."' || summoner_id || '"'), (written_at, path))
           AS puuid
  FROM cache_rows GROUP BY summoner_id
)"""

_ROSTER_CTE = f"""
roster AS ({UNION_ROSTERS_SQL}),
lookups AS (
  SELECT summoner_id, arg_max(puuid, (fetched_at, lookup_id)) AS lookup_puuid
  FROM summoner_lookups
  WHERE status = 200 AND fetched_at >= {_AS_OF} AND fetched_at < {_AS_OF} + INTERVAL 1 DAY
  GROUP BY summoner_id
),
entries AS (
  SELECT r.entry_seq, coalesce(r.summoner_id, r.puuid) AS key,
         coalesce(r.puuid, c.puuid) AS value,
         CASE WHEN r.puuid IS NOT NULL THEN 'inline' WHEN c.puuid IS NOT NULL THEN 'cache' END
           AS source,
         r.puuid IS NULL AND c.puuid IS NULL AS needs
  FROM roster r LEFT JOIN cache c ON r.summoner_id = c.summoner_id
  WHERE coalesce(r.summoner_id, r.puuid) IS NOT NULL
),
identities AS (
  SELECT * FROM (
    SELECT k.key,
           CASE WHEN k.needs AND l.lookup_puuid IS NOT NULL THEN l.lookup_puuid ELSE k.value END
             AS puuid,
           CASE WHEN k.needs AND l.lookup_puuid IS NOT NULL THEN 'lookup' ELSE k.source END
             AS source
    FROM (SELECT key, arg_max(value, entry_seq) AS value, arg_max(source, entry_seq) AS source,
                 bool_or(needs) AS needs FROM entries GROUP BY key) k
    LEFT JOIN lookups l ON l.summoner_id = k.key)
  WHERE puuid IS NOT NULL
),
recent AS (
  SELECT puuid, rank, match_id, game_start FROM (
    SELECT puuid, match_id, game_start,
           row_number() OVER (PARTITION BY puuid ORDER BY game_start DESC, match_id)::INT AS rank
    FROM (SELECT puuid, match_id, max(game_start) AS game_start
          FROM ({HISTORY_WINDOW_SQL})
          WHERE puuid IN (SELECT puuid FROM identities) GROUP BY puuid, match_id))
  WHERE rank <= 5
),
candidates AS (SELECT match_id, count(DISTINCT puuid) AS players FROM recent GROUP BY match_id),
new_ids AS (SELECT match_id FROM candidates WHERE match_id NOT IN (SELECT match_id FROM ledger
                                                                   WHERE match_id IS NOT NULL)),
landing AS (
  SELECT n.match_id, s.status,
         coalesce(s.status = 200 AND f.match_id IS NOT NULL, false) AS landed,
         CASE WHEN s.status = 200 AND f.match_id IS NOT NULL
              THEN '2026-07-27/matches/' || n.match_id || '.json' END AS path
  FROM new_ids n
  LEFT JOIN (SELECT target AS match_id, arg_max(status, (requested_at, request_id)) AS status
             FROM api_requests WHERE endpoint = 'match' AND run_date = DATE '2026-07-27'
             GROUP BY target) s USING (match_id)
  LEFT JOIN (SELECT DISTINCT regexp_replace(file_name, '\\.json$', '') AS match_id
             FROM match_files WHERE run_dir = '2026-07-27') f USING (match_id)
)"""

_CRAWL = _with(_LEDGER_CTE.format(as_of=_AS_OF), _CACHE_CTE, _ROSTER_CTE)

LOAD_LEDGER_SQL = _with(_LEDGER_CTE.format(as_of="TIMESTAMPTZ '9999-12-31 00:00:00+00'")) + """
SELECT match_id FROM ledger WHERE match_id IS NOT NULL"""

LOAD_IDENTITY_CACHE_SQL = _with(_CACHE_CTE.replace(
    f"written_at <= {_AS_OF}", "TRUE")) + "\nSELECT summoner_id, puuid FROM cache"

IDENTITY_MISSES_SQL = _CRAWL + """
SELECT DISTINCT summoner_id FROM roster
WHERE puuid IS NULL AND summoner_id IS NOT NULL
  AND summoner_id NOT IN (SELECT summoner_id FROM cache)"""

RESOLVE_IDENTITIES_SQL = _CRAWL + "\nSELECT key, puuid, source FROM identities"

UPDATE_IDENTITY_CACHE_SQL = _CRAWL + """,
misses AS (SELECT DISTINCT summoner_id FROM roster
           WHERE puuid IS NULL AND summoner_id IS NOT NULL
             AND summoner_id NOT IN (SELECT summoner_id FROM cache)),
found AS (SELECT m.summoner_id, l.lookup_puuid AS puuid FROM misses m JOIN lookups l USING
          (summoner_id))
SELECT summoner_id, puuid FROM cache WHERE summoner_id NOT IN (SELECT summoner_id FROM found)
UNION ALL SELECT summoner_id, puuid FROM found"""

RECENT_MATCHES_PER_PLAYER_SQL = _CRAWL + "\nSELECT puuid, rank, match_id, game_start FROM recent"

DISTINCT_MATCH_IDS_SQL = _CRAWL + "\nSELECT match_id, players FROM candidates"

NEW_MATCH_IDS_SQL = _CRAWL + "\nSELECT match_id FROM new_ids"

LAND_RAW_MATCHES_SQL = _CRAWL + "\nSELECT match_id, status, landed, path FROM landing"

UPDATE_LEDGER_SQL = _CRAWL + """
SELECT match_id FROM ledger WHERE match_id IS NOT NULL
UNION SELECT match_id FROM landing WHERE landed"""

REBUILD_LEDGER_SQL = _with(_LEDGER_CTE.format(as_of="TIMESTAMPTZ '9999-12-31 00:00:00+00'")) + """,
landed AS (
  SELECT DISTINCT regexp_replace(file_name, '\\.json$', '') AS match_id FROM match_files
  WHERE regexp_full_match(run_dir, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND size_bytes > 0
)
SELECT coalesce(l.match_id, f.match_id) AS match_id,
       CASE WHEN l.match_id IS NOT NULL AND f.match_id IS NOT NULL THEN 'both'
            WHEN l.match_id IS NOT NULL THEN 'ledger' ELSE 'landed' END AS source
FROM (SELECT match_id FROM ledger WHERE match_id IS NOT NULL) l
FULL JOIN landed f USING (match_id)"""

IDENTITY_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT nullif(summoner_id, '') AS s, nullif(puuid, '') AS p FROM ladder_entries
  UNION
  SELECT nullif(k, '') AS s, nullif(json_extract_string(body, '$."' || k || '"'), '') AS p
  FROM (SELECT body, unnest(json_keys(body)) AS k FROM state_files
        WHERE path LIKE '%/puuids.json')
  UNION
  SELECT nullif(summoner_id, ''), nullif(puuid, '') FROM summoner_lookups WHERE status = 200
)
SELECT s AS summoner_id, list_sort(list(DISTINCT p)) AS puuids FROM pairs
WHERE s IS NOT NULL AND p IS NOT NULL GROUP BY s HAVING count(DISTINCT p) >= 2"""

UNLANDED_MATCHES_SQL = _with(DOCUMENTS_CTE) + """
SELECT h.match_id, h.players, h.first_listed, r.last_status
FROM (SELECT match_id, count(DISTINCT puuid) AS players, min(listed_at) AS first_listed
      FROM match_history WHERE queue_id = 420 GROUP BY match_id) h
LEFT JOIN (SELECT target AS match_id, arg_max(status, (requested_at, request_id)) AS last_status
           FROM api_requests WHERE endpoint = 'match' GROUP BY target) r USING (match_id)
WHERE h.match_id NOT IN (SELECT match_id FROM classified
                         WHERE reason IS NULL AND match_id IS NOT NULL)"""

CONTINUOUS_INGEST_SQL = _with(_LEDGER_CTE.format(as_of="TIMESTAMPTZ '2026-07-20 06:00:00+00'")) + """,
listed AS (
  SELECT match_id, min(listed_at) AS first_listed FROM match_history
  WHERE queue_id = 420 AND game_start BETWEEN listed_at - INTERVAL 7 DAY AND listed_at
    AND match_id NOT IN (SELECT match_id FROM ledger WHERE match_id IS NOT NULL)
  GROUP BY match_id
),
payloads AS (
  SELECT file_name, run_dir, row_number() OVER (PARTITION BY file_name ORDER BY modified_at, run_dir) AS place
  FROM match_files WHERE body <> '' AND regexp_full_match(run_dir, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT match_id, first_listed, run_dir IS NOT NULL AS landed, run_dir
FROM listed LEFT JOIN payloads ON file_name = match_id || '.json' AND place = 1"""

MATCH_LINEAGE_SQL = _with(DOCUMENTS_CTE) + """,
files AS (
  SELECT regexp_replace(c.file_name, '\\.json$', '') AS match_id, c.body <> '' AS landed, c.reason IS NULL AS valid,
         (c.run_dir, c.file_name) IN (SELECT (run_dir, file_name) FROM valid) AS counted
  FROM classified c WHERE regexp_full_match(c.run_dir, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
ids AS (
  SELECT match_id FROM match_history WHERE queue_id = 420 UNION SELECT target FROM api_requests WHERE endpoint = 'match'
  UNION SELECT match_id FROM files UNION SELECT match_id FROM raw_matches WHERE match_id IS NOT NULL
),
f AS (SELECT match_id, bool_or(landed) AS landed, bool_or(valid) AS valid, bool_or(counted) AS counted FROM files GROUP BY match_id),
steps AS (
  SELECT match_id, match_id IN (SELECT match_id FROM match_history WHERE queue_id = 420) AS listed,
         match_id IN (SELECT target FROM api_requests WHERE endpoint = 'match' AND status = 200) AS fetched,
         coalesce(landed, false) AS landed, coalesce(valid, false) AS valid, coalesce(counted, false) AS counted,
         match_id IN (SELECT match_id FROM raw_matches WHERE match_id IS NOT NULL) AS loaded
  FROM ids LEFT JOIN f USING (match_id)
)
SELECT *, CASE WHEN NOT fetched THEN 'fetched' WHEN NOT landed THEN 'landed' WHEN NOT valid THEN 'valid'
               WHEN NOT counted THEN 'counted' WHEN NOT loaded THEN 'loaded' END AS lost_at FROM steps"""

PLAYER_IDENTITY_GROUPS_SQL = ("WITH RECURSIVE " + DOCUMENTS_CTE + """,
cached AS (
  SELECT unnest(json_keys(body)) AS s, body FROM state_files WHERE path LIKE '%/puuids.json' AND json_valid(body)
),
pairs AS (
  SELECT summoner_id AS s, puuid AS p FROM ladder_entries
  UNION SELECT s, json_extract_string(body, '$."' || s || '"') FROM cached
  UNION SELECT summoner_id, puuid FROM summoner_lookups WHERE status = 200
  UNION SELECT summoner_id, puuid FROM participants
),
named AS (SELECT DISTINCT 's' || nullif(s, '') AS a, 'p' || nullif(p, '') AS b FROM pairs),
links AS (SELECT a, b FROM named WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM named WHERE a IS NOT NULL AND b IS NOT NULL),
reach(id, other) AS (
  SELECT id, id FROM (SELECT a AS id FROM named UNION SELECT b FROM named) WHERE id IS NOT NULL
  UNION SELECT id, b FROM reach JOIN links ON other = a
)
SELECT CASE WHEN id[1] = 'p' THEN 'puuid' ELSE 'summoner_id' END AS kind, substr(id, 2) AS id,
       substr(min(other), 2) AS player, count(*) AS ids
FROM reach GROUP BY reach.id""")

SCAN_RAW_TABLE_SQL = """
SELECT match_id, info, loaded_at,
       coalesce(json_valid(info) AND json_type(info::JSON) = 'OBJECT', false) AS info_valid
FROM raw_matches"""

_STAGE_CTE = f"""
raw AS (
  SELECT match_id, loaded_at, info::JSON AS j FROM raw_matches
  WHERE json_valid(info) AND json_type(info::JSON) = 'OBJECT'
),
staged AS (
  SELECT r.match_id, r.loaded_at,
         json_extract_string(p, '$.championName') AS champion_name,
         json_extract_string(p, '$.teamPosition') AS team_position,
         TRY_CAST(json_extract_string(p, '$.win') AS BOOLEAN) AS win,
         {_int('p', '$.kills')} AS kills, {_int('p', '$.deaths')} AS deaths,
         {_int('p', '$.assists')} AS assists,
         {_int('r.j', '$.gameDuration')} AS game_duration,
         CASE WHEN json_extract_string(r.j, '$.gameVersion') IS NOT NULL
              THEN split_part(json_extract_string(r.j, '$.gameVersion'), '.', 1) || '.' ||
                   split_part(json_extract_string(r.j, '$.gameVersion'), '.', 2) END AS patch
  FROM raw r, LATERAL (SELECT unnest(json_extract(r.j, '$.participants[*]')) AS p) u
  WHERE json_type(r.j, '$.participants') = 'ARRAY'
),
stage AS (
  SELECT match_id, loaded_at, champion_name, team_position, win, kills, deaths, assists,
         game_duration, patch
  FROM staged WHERE game_duration >= 900 AND team_position IS NOT NULL AND team_position <> ''
)"""

STAGE_MATCHES_SQL = _with(_STAGE_CTE) + "\nSELECT * FROM stage"

CHAMPION_STATS_MART_SQL = _with(_STAGE_CTE) + """
SELECT g.champion_name, g.team_position, g.patch, g.games_played, g.wins,
       (2 * g.wins * 10000 + g.games_played) // (2 * g.games_played) / 10000 AS win_rate,
       CASE WHEN t.total_matches > 0 THEN (2 * g.games_played * 10000 + 2 * t.total_matches)
            // (4 * t.total_matches) / 10000 END AS pick_rate,
       CASE WHEN g.d IS NOT NULL THEN (2 * (g.k + g.a) * 100 + greatest(g.d, 1))
            // (2 * greatest(g.d, 1)) / 100 END AS avg_kda
FROM (SELECT champion_name, team_position, patch, count(*) AS games_played,
             count(*) FILTER (WHERE win) AS wins, sum(kills) AS k, sum(deaths) AS d,
             sum(assists) AS a
      FROM stage WHERE patch IS NOT NULL GROUP BY ALL HAVING count(*) >= 20) g
LEFT JOIN (SELECT patch, count(DISTINCT match_id) AS total_matches FROM stage
           WHERE patch IS NOT NULL GROUP BY patch) t USING (patch)"""

_MART_BEFORE = CHAMPION_STATS_MART_SQL.replace(
    "FROM raw_matches", "FROM (SELECT * FROM raw_matches WHERE loaded_at <= TIMESTAMPTZ '2026-07-20 06:00:00+00') r")

MART_INCREMENTAL_REFRESH_SQL = f"""
SELECT n.champion_name, n.team_position, n.patch, CASE WHEN o.patch IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.games_played AS games_before, n.games_played, n.wins, n.win_rate, n.pick_rate, n.avg_kda
FROM ({CHAMPION_STATS_MART_SQL}) n LEFT JOIN ({_MART_BEFORE}) o
  ON n.patch = o.patch AND n.team_position = o.team_position AND n.champion_name IS NOT DISTINCT FROM o.champion_name
WHERE o.patch IS NULL OR (n.games_played, n.wins, n.win_rate, n.pick_rate, n.avg_kda)
                         IS DISTINCT FROM (o.games_played, o.wins, o.win_rate, o.pick_rate, o.avg_kda)"""

WAREHOUSE_TESTS_SQL = f"""
WITH loads AS (SELECT *, count(*) OVER (PARTITION BY match_id) AS copies,
                      coalesce(json_valid(info) AND json_type(CASE WHEN json_valid(info) THEN info END) = 'OBJECT', false) AS ok
               FROM raw_matches),
staged AS ({STAGE_MATCHES_SQL}),
mart AS ({CHAMPION_STATS_MART_SQL}),
tests AS (
  SELECT 'raw_match_id_not_null' AS check_name, 'raw_matches' AS relation, match_id IS NULL AS bad FROM loads
  UNION ALL SELECT 'raw_match_id_unique', 'raw_matches', match_id IS NOT NULL AND copies > 1 FROM loads
  UNION ALL SELECT 'raw_info_valid', 'raw_matches', NOT ok FROM loads
  UNION ALL SELECT 'stage_champion_not_null', 'stage_matches', champion_name IS NULL FROM staged
  UNION ALL SELECT 'stage_patch_not_null', 'stage_matches', patch IS NULL FROM staged
  UNION ALL SELECT 'stage_result_not_null', 'stage_matches',
                   win IS NULL OR kills IS NULL OR deaths IS NULL OR assists IS NULL FROM staged
  UNION ALL SELECT 'stage_role_accepted', 'stage_matches',
                   team_position NOT IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY') FROM staged
  UNION ALL SELECT 'mart_key_unique', 'champion_stats_mart',
                   count(*) OVER (PARTITION BY champion_name, team_position, patch) > 1 FROM mart
  UNION ALL SELECT 'mart_values_in_range', 'champion_stats_mart',
                   NOT (wins BETWEEN 0 AND games_played AND games_played >= 20) FROM mart
)
SELECT names.check_name, names.relation, count(bad) AS rows_checked, count(*) FILTER (WHERE bad) AS failures,
       count(*) FILTER (WHERE bad) = 0 AS passed
FROM (VALUES ('raw_match_id_not_null', 'raw_matches'), ('raw_match_id_unique', 'raw_matches'),
             ('raw_info_valid', 'raw_matches'), ('stage_champion_not_null', 'stage_matches'),
             ('stage_patch_not_null', 'stage_matches'), ('stage_result_not_null', 'stage_matches'),
             ('stage_role_accepted', 'stage_matches'), ('mart_key_unique', 'champion_stats_mart'),
             ('mart_values_in_range', 'champion_stats_mart')) names(check_name, relation)
LEFT JOIN tests USING (check_name) GROUP BY names.check_name, names.relation"""

WAREHOUSE_UPSERT_SQL = """
SELECT match_id, arg_max([info], (loaded_at, info IS NOT NULL, info))[1] AS info,
       max(loaded_at) AS loaded_at,
       count(*) AS loads
FROM raw_matches WHERE match_id IS NOT NULL GROUP BY match_id"""

LATEST_PARTITION_SQL = """
SELECT run_dir, file_name, body FROM match_files
WHERE run_dir = (SELECT max(run_dir) FROM match_files
                 WHERE regexp_full_match(run_dir, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))"""


def reference_queries() -> dict[str, str]:
    """Query name to its DuckDB statement."""
    return {
        "scan_match_files": SCAN_MATCH_FILES_SQL,
        "quarantine_malformed": QUARANTINE_MALFORMED_SQL,
        "malformed_gate": MALFORMED_GATE_SQL,
        "quarantine_summary": QUARANTINE_SUMMARY_SQL,
        "raw_zone_inventory": RAW_ZONE_INVENTORY_SQL,
        "flatten_participants": FLATTEN_PARTICIPANTS_SQL,
        "filter_valid": FILTER_VALID_SQL,
        "derive_patch": DERIVE_PATCH_SQL,
        "patch_match_counts": PATCH_MATCH_COUNTS_SQL,
        "champion_stats": CHAMPION_STATS_SQL,
        "current_patch": CURRENT_PATCH_SQL,
        "eligible_stats": ELIGIBLE_STATS_SQL,
        "top_per_role": TOP_PER_ROLE_SQL,
        "ranked_by_role": RANKED_BY_ROLE_SQL,
        "meta_summary": META_SUMMARY_SQL,
        "champion_role_share": CHAMPION_ROLE_SHARE_SQL,
        "leaderboards_per_patch": LEADERBOARDS_PER_PATCH_SQL,
        "patch_trend": PATCH_TREND_SQL,
        "team_consistency_check": TEAM_CONSISTENCY_CHECK_SQL,
        "dedupe_match_documents": DEDUPE_MATCH_DOCUMENTS_SQL,
        "duplicate_landings": DUPLICATE_LANDINGS_SQL,
        "player_champion_stats": PLAYER_CHAMPION_STATS_SQL,
        "request_outcome_summary": REQUEST_OUTCOME_SUMMARY_SQL,
        "failed_player_tags": FAILED_PLAYER_TAGS_SQL,
        "ladder_tier_history": LADDER_TIER_HISTORY_SQL,
        "union_rosters": UNION_ROSTERS_SQL,
        "history_window": HISTORY_WINDOW_SQL,
        "load_ledger": LOAD_LEDGER_SQL,
        "load_identity_cache": LOAD_IDENTITY_CACHE_SQL,
        "identity_misses": IDENTITY_MISSES_SQL,
        "resolve_identities": RESOLVE_IDENTITIES_SQL,
        "update_identity_cache": UPDATE_IDENTITY_CACHE_SQL,
        "recent_matches_per_player": RECENT_MATCHES_PER_PLAYER_SQL,
        "distinct_match_ids": DISTINCT_MATCH_IDS_SQL,
        "new_match_ids": NEW_MATCH_IDS_SQL,
        "land_raw_matches": LAND_RAW_MATCHES_SQL,
        "update_ledger": UPDATE_LEDGER_SQL,
        "rebuild_ledger": REBUILD_LEDGER_SQL,
        "identity_conflicts": IDENTITY_CONFLICTS_SQL,
        "unlanded_matches": UNLANDED_MATCHES_SQL,
        "latest_partition": LATEST_PARTITION_SQL,
        "patch_matchup_matrix": PATCH_MATCHUP_MATRIX_SQL,
        "champion_duo_synergy": CHAMPION_DUO_SYNERGY_SQL,
        "tier_meta_report": TIER_META_REPORT_SQL,
        "player_role_history": PLAYER_ROLE_HISTORY_SQL,
        "continuous_ingest": CONTINUOUS_INGEST_SQL,
        "match_lineage": MATCH_LINEAGE_SQL,
        "player_identity_groups": PLAYER_IDENTITY_GROUPS_SQL,
        "participant_store_refresh": PARTICIPANT_STORE_REFRESH_SQL,
    }
