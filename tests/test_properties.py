"""Properties of the scorer and the job, checked against plain Python and each other."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import names
from scoring_model import score

NAME = st.text(alphabet="ab C", max_size=9)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(NAME, NAME), min_size=1, max_size=40))
def test_score_matches_plain_python_and_is_symmetric(spark, pairs):
    df = spark.createDataFrame(pairs, "l string, r string")
    out = df.select(
        names.name_similarity("l", "r").alias("s"),
        names.name_similarity("r", "l").alias("t"),
        names.is_accepted(names.name_similarity("l", "r")).alias("ok"),
    ).collect()
    for (left, right), row in zip(pairs, out):
        expected, accepted = score(left, right)
        assert row.s == row.t
        if expected is None:
            assert row.s is None and row.ok is False
        else:
            assert row.s == expected
            assert 0.0 <= row.s <= 1.0
            assert row.ok == accepted


def test_threshold_never_adds_devices(spark, small_dir):
    from marquee.operators import analysis
    from marquee.plans import VenueMatching

    m = VenueMatching.from_landed(spark, small_dir)
    sweep = analysis.threshold_sweep(m.visits, m.top).collect()
    by_segment = {}
    for row in sorted(sweep, key=lambda r: r.threshold):
        by_segment.setdefault(row.segment, []).append(row.devices)
    for sizes in by_segment.values():
        assert sizes == sorted(sizes, reverse=True)
    at_02 = {r.segment: r.devices for r in m.with_params(threshold=0.2).sizes().collect()}
    at_05 = {r.segment: r.devices for r in m.with_params(threshold=0.5).sizes().collect()}
    assert all(at_05[s] <= at_02[s] for s in at_02)


def test_sweep_equals_rerunning_the_job(spark, small_dir):
    from marquee.operators import analysis
    from marquee.plans import VenueMatching

    m = VenueMatching.from_landed(spark, small_dir)
    sweep = {
        (round(r.threshold, 1), r.segment): r.devices
        for r in analysis.threshold_sweep(m.visits, m.top).collect()
    }
    for t in (0.0, 0.3, 0.6):
        rerun = {r.segment: r.devices for r in m.with_params(threshold=t).sizes().collect()}
        for segment, devices in rerun.items():
            assert sweep[(t, segment)] == devices


def test_variants_are_subsets(spark, small_dir):
    from marquee.operators import segments
    from marquee.plans import VenueMatching

    m = VenueMatching.from_landed(spark, small_dir)
    by_name = m.segments("name")
    for smaller in (
        m.segments("venue"),
        segments.feed_overlap_segments(m.matched("name")),
        m.with_params(one_per_block=True).segments("name"),
    ):
        assert smaller.subtract(by_name).count() == 0
    whole = by_name.where(F.col("segment") == "whole").select("device")
    tiers = by_name.where(F.col("segment") != "whole").select("device")
    assert tiers.subtract(whole).count() == 0


def test_duplicates_and_partitioning_change_nothing(spark, small_dir):
    from marquee.plans import VenueMatching
    from marquee.sources import read_landed

    base = VenueMatching.from_landed(spark, small_dir).segments()
    tab = read_landed(spark, small_dir, "a")
    pipe = read_landed(spark, small_dir, "b")
    catalog = read_landed(spark, small_dir, "catalog")
    shuffled = VenueMatching(
        tab.unionByName(tab).repartition(7), pipe.repartition(3), catalog
    ).segments()
    assert sorted(base.collect()) == sorted(shuffled.collect())
