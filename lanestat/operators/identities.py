"""Which ids belong to one player.

A player has a summoner id and a puuid, and either may change: accounts are
transferred and the keys of the service are replaced.  Every landed row that shows a
summoner id beside a puuid links the two.  Ids joined by any chain of links are one
player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanestat.operators.discovery import cache_entries

PAIR = ["summoner_id", "puuid"]


def identity_pairs(ladder: DataFrame, state: DataFrame, lookups: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct ``summoner_id, puuid`` of all landed rows; blank ids are null."""
    caches = cache_entries(state.filter(F.col("path").endswith("/puuids.json")))
    played = documents.filter(F.col("reason").isNull()).select(F.explode("participants").alias("p")).select("p.summoner_id", "p.puuid")
    pairs = ladder.select(PAIR)
    for other in (caches, lookups.filter(F.col("status") == 200), played):
        pairs = pairs.union(other.select(PAIR))
    return pairs.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in PAIR]).distinct()


def star_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) that isn't the least of
    its component; ``root`` is.

    Each round ties every neighbour of a node to the least one around it, once from
    above and once from below.  Chains so turn into stars in a few rounds, and the
    number of links doesn't grow.
    """
    edges = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint())
    state = None
    while True:
        # The sum tells one set of links from another.
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return edges
        state = found
        around = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (around.filter(F.col("other") > F.col("node")).join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(lowest, "node")
        edges = (tied.select("node", F.col("least").alias("root"))
                 .union(tied.filter(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root")))
                 .distinct().checkpoint())


def player_identity_groups(pairs: DataFrame) -> DataFrame:
    """``kind, id, player, ids`` of every id in ``pairs``.

    ``player`` is the least puuid of the player's ids, or the summoner id when there
    is none; ``ids`` counts them.
    """
    # A leading letter keeps the kinds apart and puts puuids first.
    named = pairs.select(F.concat(F.lit("s"), "summoner_id").alias("a"), F.concat(F.lit("p"), "puuid").alias("b"))
    roots = star_components(named.filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    nodes = named.select(F.explode(F.array("a", "b")).alias("node")).filter(F.col("node").isNotNull()).distinct()
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("ids"))
    text = lambda c: F.substring(c, 2, 1 << 30)
    return grouped.join(sizes, "root").select(
        F.when(F.col("node").startswith("p"), "puuid").otherwise("summoner_id").alias("kind"),
        text("node").alias("id"), text("root").alias("player"), "ids")
