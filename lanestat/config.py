"""Defaults of the statistics job, gathered in one place.

Every operator takes these as keyword parameters; the values here are
the defaults a run uses when nothing else is given.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Leaderboard roles, in the order reports list them.
ROLES: tuple[str, ...] = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")

# Ladder tiers requested by a crawl run, in report order.
TIERS: tuple[str, ...] = ("CHALLENGER", "GRANDMASTER")

RANKED_SOLO_QUEUE = 420
MATCHES_PER_PLAYER = 5
LOOKBACK_DAYS = 7
MIN_GAME_DURATION_S = 900
MIN_GAMES = 10
TOP_N = 2
MALFORMED_LIMIT = 0.10
REGION = "EUW"

# Crawl runs start at this UTC hour on their run date; reports of a run are
# stamped at the report hour of the same date.
CRAWL_HOUR_UTC = 6
REPORT_HOUR_UTC = 12

# The folder-name shape a run folder must have: four digits, dash, two
# digits, dash, two digits (shape only, no calendar check).
RUN_DIR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class StatsProfile:
    """How champion statistics are computed and rounded.

    ``pipeline`` is the default job; ``mart`` is the warehouse profile,
    which halves pick rate, needs 20 games and rounds inside the table.
    """

    name: str
    picks_per_match: int = 1
    min_games: int = MIN_GAMES
    min_duration_s: int = MIN_GAME_DURATION_S
    roles: tuple[str, ...] = field(default=ROLES)


PIPELINE = StatsProfile(name="pipeline", picks_per_match=1, min_games=MIN_GAMES)
MART = StatsProfile(name="mart", picks_per_match=2, min_games=20)
