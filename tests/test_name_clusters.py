"""Clusters of similar names and components against plain loops over all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from marquee.operators import name_clusters
from marquee.operators.components import connected_components
from marquee.plans import audience
from marquee.plans.workspace import stored
from marquee.sources import parse_feed_a, parse_feed_b, read_landed


def similar(left, right):
    """The token-overlap score in 32-bit floats, compared with one half."""

    def bag(name):
        tokens = name.lower().rstrip(" ").split(" ")
        return Counter() if name and not name.rstrip(" ") else Counter(tokens)

    a, b = bag(left), bag(right)
    if not a or not b:
        return False
    shared = np.float32((a & b).total())
    return float(shared / np.float32(a.total()) + shared / np.float32(b.total())) / 2 >= 0.5


def clusters_by_pairs(nodes):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for one in nodes:
        for other in nodes:
            if one < other and one[0] == other[0] and similar(one[1], other[1]):
                low, high = sorted((find(one), find(other)))
                root[high] = low
    sizes = Counter(map(find, nodes))
    return {(*node, "|".join(find(node)), sizes[find(node)]) for node in nodes}


@pytest.mark.parametrize("longest", [4, 12])
def test_clusters_of_a_crowded_block_match_all_pairs(spark, longest):
    draw = random.Random(longest)
    words = ["".join(draw.choices("aei", k=3)) for _ in range(60)] + ["", "", "rex", "Rex"]
    names = {" ".join(draw.choices(words, k=draw.randint(2, longest))) for _ in range(350)}
    nodes = {("ames ia", name) for name in names | {"", " ", "   ", "cinema", "b|c"}}
    nodes |= {("reno nv", "cinema"), ("a|b", "c"), ("a", "b|c")}
    venues = spark.createDataFrame([*nodes, *list(nodes)[:20]], "block string, name string")
    found = set(map(tuple, name_clusters.venue_name_clusters(venues, stored).collect()))
    assert found == clusters_by_pairs(sorted(nodes))


def test_a_crowded_block_needs_few_links(spark):
    venues = spark.createDataFrame([("b", f"cinema w{i}") for i in range(3000)], "block string, name string")
    nodes = name_clusters._nodes(venues)
    assert name_clusters.links_of_short_names(nodes, 0.5).count() == 2999


def test_clusters_of_both_feeds(spark, odd_dir):
    rows = [
        (r.city.lower() + " " + r.state.lower(), r.name)
        for parse, source in ((parse_feed_a, "a"), (parse_feed_b, "b"))
        for r in parse(read_landed(spark, odd_dir, source)).select("city", "state", "name").distinct().collect()
    ]
    found = set(map(tuple, audience.clustered_names(spark, odd_dir).collect()))
    by_block = {}
    for node in set(rows):
        by_block.setdefault(node[0], []).append(node)
    assert found == set().union(*map(clusters_by_pairs, by_block.values()))


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    edges = [*chain, *star, (7, 7), (3, 2), (2, 3), (3, 2)]
    found = connected_components(spark.createDataFrame(edges, "node long, other long"), stored)
    expected = {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 700)} | {3: 2}
    assert {r.node: r.component for r in found.collect()} == expected and found.count() == len(expected)
    assert connected_components(spark.createDataFrame([], "node long, other long"), stored).count() == 0
