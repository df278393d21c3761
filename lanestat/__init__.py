"""lanestat: ranked-match statistics on Spark.

Raw match documents landed by a crawler are parsed, quarantined when
malformed, flattened into one row per participant and aggregated into
win rate, pick rate and kill/death/assist ratios per champion, role and
patch.  Leaderboards, run summaries, crawl bookkeeping (rosters,
identities, ledgers) and a warehouse profile are built the same way:
as DataFrame transformations that Catalyst plans and Spark executes.
"""

__all__ = ["config", "session"]
