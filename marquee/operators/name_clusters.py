"""Clusters of venue names that are alike, directly or through others, within a block.

Comparing all names of a crowded block would be quadratic, and so would listing all links: in
a town of cinemas, every two names may share the word "cinema".  Clusters only need enough links
to hold together.  Two names are similar when they share some set of words that is large
enough for their lengths.  Of all names that hold a given set of words, each one that is
similar to any other of them is similar to the shortest, because the score falls with a name's
length.  So for each set of words only links to its shortest name are made.

A name has as many sets of words as there are subsets, so this serves names of up to
``SHORT_TOKENS`` words.  Longer names are rare.  They are compared with the names that share
one of their rare words, and verified by the score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.names import name_similarity, name_tokens, overlap_score
from marquee.operators.components import connected_components
from marquee.operators.joins import bounded_join

SIMILAR = 0.5
SHORT_TOKENS = 8


def _nodes(venues: DataFrame) -> DataFrame:
    """Distinct names of each block, with a key that sorts by name and their numbered words.

    A repeated word is numbered, so that bags of words become sets.
    """
    tokens = F.array_sort(name_tokens("name"))
    numbered = F.transform(
        "tokens",
        lambda token, at: F.concat_ws(
            " ", token, F.size(F.filter(F.slice("tokens", 1, at + 1), lambda t: t == token))
        ),
    )
    return (
        venues.where(F.col("block").isNotNull())
        .select("block", "name")
        .distinct()
        # The length keeps blocks and names apart that give the same text together.
        .withColumn("node", F.concat(F.length("block"), F.lit(":"), "block", F.lit("|"), "name"))
        .withColumn("tokens", tokens)
        .withColumn("words", numbered)
        .withColumn("size", F.size("words"))
    )


def links_of_short_names(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, other): links that hold together the similar names of up to ``SHORT_TOKENS`` words."""
    subsets = F.expr(
        "transform(sequence(1, shiftleft(1, size) - 1), "
        "m -> array_join(filter(words, (w, i) -> shiftright(m, i) % 2 = 1), ' '))"
    )
    shared = F.size(F.split("subset", " ")) / 2
    held = (
        nodes.where(F.col("size").between(1, SHORT_TOKENS))
        .select("block", "node", "size", F.explode(subsets).alias("subset"))
        .withColumn("shared", shared.cast("int"))
    )
    shortest = (
        held.groupBy("block", "subset")
        .agg(F.min(F.struct("size", "node")).alias("shortest"), F.count(F.lit(1)).alias("names"))
        .where("names > 1")
        .select("block", "subset", "shortest")
    )
    similar = overlap_score("shared", "size", "shortest.size") >= threshold
    return (
        bounded_join(held, shortest, ["block", "subset"], salt_by=["node"])
        .where(similar & (F.col("node") != F.col("shortest.node")))
        .select("node", F.col("shortest.node").alias("other"))
        .distinct()
    )


def links_of_long_names(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, other): all links between a name of more than ``SHORT_TOKENS`` words and one no longer.

    To be similar to a long name, the other must share so many words with it that one of them is
    among the first few of its own, in whatever order; taking rare words first leaves few pairs.
    """
    long = nodes.where(F.col("size") > SHORT_TOKENS)
    near = nodes.where(F.col("size") > 0).join(long.select("block").distinct(), "block", "left_semi")
    words = near.select("block", "node", F.explode("words").alias("word"))
    uses = words.groupBy("block", "word").agg(F.count(F.lit(1)).alias("uses"))
    partner = F.greatest("size", F.lit(SHORT_TOKENS + 1))
    # A little less than the exact bound, so that rounding never loses a pair.
    needed = F.ceil(2 * threshold * F.col("size") * partner / (F.col("size") + partner) - 0.001)
    rare = (
        words.join(uses, ["block", "word"])
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
        .join(near.select("node", "block", "name", "size"), "node")
        .withColumn("first", F.slice("ranked", F.lit(1), (F.col("size") - F.greatest(needed, F.lit(1)) + 1).cast("int")))
        .select("block", "node", "name", "size", F.explode("first.word").alias("word"))
    )
    held = long.select(
        "block",
        F.col("node").alias("other"),
        F.col("name").alias("other_name"),
        F.col("size").alias("other_size"),
        F.explode("words").alias("word"),
    )
    return (
        bounded_join(rare, held, ["block", "word"], salt_by=["node"])
        .where((F.col("size") <= F.col("other_size")) & (F.col("node") != F.col("other")))
        .select("node", "name", "other", "other_name")
        .distinct()
        .where(name_similarity("name", "other_name") >= threshold)
        .select("node", "other")
    )


def venue_name_clusters(
    venues: DataFrame, keep: Callable[[DataFrame], DataFrame], threshold: float = SIMILAR
) -> DataFrame:
    """One row per distinct (block, name) of both feeds: block, name, cluster_id, size.

    Names of one block are linked when their similarity is at least ``threshold``; a cluster is
    what links hold together.  ``cluster_id`` is ``block|name`` of its first name and ``size``
    its number of names.  ``keep`` stores a table and returns it without its lineage.
    """
    nodes = keep(_nodes(venues))
    links = links_of_short_names(nodes, threshold).unionByName(links_of_long_names(nodes, threshold))
    found = connected_components(links, keep)
    clustered = keep(
        bounded_join(nodes.select("block", "name", "node"), found, ["node"], "left", persist_small=False)
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node")
    )
    sizes = clustered.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return bounded_join(clustered, sizes, ["component"], salt_by=["name"]).select(
        "block", "name", _without_length(F.col("component")).alias("cluster_id"), "size"
    )


def _without_length(key: Column) -> Column:
    return F.regexp_replace(key, r"\A[0-9]+:", "")
