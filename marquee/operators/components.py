"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import bounded_join

MAX_ROUNDS = 60


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``edges`` has the columns ``node`` and ``other``, in any order and with repeats.  Nodes that
    are the smallest of their component have no row.  ``keep`` stores a table and returns it
    without its lineage.

    Each round moves every node's edges to the smallest node around it, first among larger,
    then among smaller neighbours, until nothing changes; rounds grow with the logarithm of
    the longest chain.  The smallest neighbours are found before the shuffle, part by part.
    They are then joined to the edges by broadcast, or salted by the edges' other ends, so the
    edges of a node that links to very many others never meet in one task.
    """

    def with_low(links: DataFrame) -> DataFrame:
        low = keep(links.groupBy("node").agg(F.min("component").alias("low")))
        return bounded_join(links, low, ["node"], salt_by=["component"], persist_small=False)

    def state(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component") % 1_000_003)).first()

    links = keep(
        edges.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("component"))
        .distinct()
    )
    now = state(links)
    for _ in range(MAX_ROUNDS):
        if not now[0]:
            return links
        both = links.union(links.select("component", "node"))
        larger = keep(
            with_low(both)
            .where("component > node")
            .select(F.col("component").alias("node"), F.least("node", "low").alias("component"))
            .distinct()
        )
        smaller = with_low(larger)
        links = keep(
            smaller.select("node", F.col("low").alias("component"))
            .union(smaller.where("component <> low").select("component", "low"))
            .distinct()
        )
        before, now = now, state(links)
        if now == before:
            return links
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
