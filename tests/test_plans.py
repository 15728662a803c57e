"""Physical plans: no Python evaluation, no Cartesian products, one scan per feed."""

from marquee.plans import VenueMatching


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_plan_stays_in_the_jvm(spark, small_dir):
    m = VenueMatching.from_landed(spark, small_dir)
    plan = _plan(m.segments("name"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_selection_broadcasts_small_keys(spark, small_dir):
    m = VenueMatching.from_landed(spark, small_dir)
    plan = _plan(m.matched("name"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_salted_join_when_keys_exceed_the_bound(spark, small_dir):
    m = VenueMatching.from_landed(spark, small_dir).with_params(max_broadcast_rows=1)
    plan = _plan(m.matched("name"))
    assert "_salt" in plan
    base = VenueMatching.from_landed(spark, small_dir)
    assert sorted(m.segments().collect()) == sorted(base.segments().collect())


def test_feed_scan_count_does_not_grow_with_tiers(spark, small_dir):
    m = VenueMatching.from_landed(spark, small_dir)
    plan = m.segments("name")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("tab_visit_lines") <= 2
