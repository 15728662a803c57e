"""Reports on the venues and devices that dominate the feeds."""

from marquee.operators.sketches import heavy_hitter_venues


def test_heavy_hitters_hold_their_share_of_their_own_feed(spark):
    venues = [("a", "Big", 60), ("a", "Edge", 20), ("a", "Small", 19), ("a", None, 1), ("b", "Small", 1), ("b", "Other", 4)]
    rows = [(feed, name, "Troy", "NY") for feed, name, count in venues for _ in range(count)]
    visits = spark.createDataFrame(rows, "feed string, name string, city string, state string")
    found = heavy_hitter_venues(visits, share=0.2)
    assert {(r.feed, r.name, r.visits_est) for r in found.collect()} == {
        ("a", "Big", 60), ("a", "Edge", 20), ("b", "Small", 1), ("b", "Other", 4),
    }
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
