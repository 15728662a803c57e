"""Buying plans, cohorts, unified visits, erasure, catalog changes and cached join sides.

All devices, theaters and lines here are made up for the tests.
"""

import datetime as dt
import random

import pytest

from marquee.operators.attribution import unified_visits, visits_by_reporter
from marquee.operators.buy_plan import devices_by_theaters, theater_buy_plan
from marquee.operators.cohorts import cohort_retention
from marquee.operators.joins import bounded_join, released_join_sides
from marquee.plans import VenueMatching, deliveries
from marquee.plans.erasure import erase_devices

LINES = "src_file string, line_no long, received_at timestamp, line string"


def greedy(seen: dict[int, set], n: int) -> list[tuple]:
    """The plan by a plain loop over the devices of each theater."""
    plan, reached = [], set()
    while len(plan) < n:
        line, new = min(((t, d - reached) for t, d in seen.items()), key=lambda x: (-len(x[1]), x[0]))
        if not new:
            break
        reached |= new
        plan.append((len(plan) + 1, line, len(new), len(reached)))
    return plan


@pytest.mark.parametrize("n", [3, 50])
def test_buying_plan_equals_a_plain_loop(spark, n):
    rng = random.Random(n)
    seen = {t: {"everywhere", *(f"d{rng.randrange(60)}" for _ in range(rng.randrange(1, 15)))} for t in range(12)}
    rows = [(t, d) for t, devices in seen.items() for d in devices] * 2
    sets = devices_by_theaters(spark.createDataFrame(rows, "line_no long, device string")).cache()
    plan = [tuple(r) for r in theater_buy_plan(sets, n).orderBy("position").collect()]
    assert [r[:4] for r in plan] == greedy(seen, n)
    everyone = len(set.union(*seen.values()))
    assert [r[4] for r in plan] == [r[3] / everyone for r in plan]


def test_buying_plan_without_visits_is_empty(spark):
    nothing = spark.createDataFrame([], "line_no long, device string")
    assert theater_buy_plan(devices_by_theaters(nothing)).collect() == []


def selected(spark, *visits):
    return spark.createDataFrame([("whole", *v) for v in visits], "segment string, device string, date string")


def test_cohorts_return_by_week_and_outside_dates_found_none(spark):
    span = (dt.date(2025, 3, 1), dt.date(2025, 3, 16))
    visits = selected(
        spark, ("x", "2025-03-02"), ("x", "2025-03-10"), ("x", "2025-03-10"), ("y", "2025-03-01"),
        ("z", "2025-03-09"), ("z", "1970-01-01"), ("z", "2025-03-17"), ("w", "unknown"),
    )
    rows = cohort_retention(visits, span).orderBy("cohort_week", "weeks_later").collect()
    first, second = dt.date(2025, 2, 24), dt.date(2025, 3, 3)
    assert [tuple(r)[1:] for r in rows] == [
        (first, 0, 2, 1.0), (first, 1, 0, 0.0), (first, 2, 1, 0.5), (second, 0, 1, 1.0), (second, 1, 0, 0.0),
    ]


def test_reports_of_one_visit_are_merged(spark):
    rows = [
        ("a", "f", 1, "AB", "2025-05-01", "ames ia", "Rex"),
        ("a", "f", 1, "AB", "2025-05-01", "ames ia", "Rex"),  # landed twice
        ("a", "f", 2, "ab", "2025-05-01", "ames ia", "Rex"),
        ("b", "f", 1, "ab", "2025-05-01", "ames ia", "Rex"),
        ("b", "g", 1, "ab", "2025-05-02", "ames ia", "Rex"),
        ("b", "g", 2, "ab", "n/a", "ames ia", "Rex"),
    ]
    schema = "feed string, src_file string, line_in_file long, device string, date string, block string, catalog_name string"
    unified = unified_visits(spark.createDataFrame(rows, schema))
    assert {(r.visit_date.day, r.reports_a, r.reports_b) for r in unified.collect()} == {(1, 2, 1), (2, 0, 1)}
    assert dict(map(tuple, visits_by_reporter(unified).collect())) == {"both": 1, "b_only": 1}


def test_erasure_removes_requested_devices_only_and_only_once(spark, tmp_path):
    tab = spark.createDataFrame(
        [("f", 1, None, "AB\tx"), ("f", 1, None, "AB\tx"), ("f", 2, None, "ab"), ("g", 1, None, "abc\tab"),
         ("g", 2, None, " ab\t"), ("g", 3, None, None)], LINES,
    )
    pipe = spark.createDataFrame([("h", 1, None, "Ab|1"), ("h", 2, None, "zz\tab|1")], LINES)
    requests = spark.createDataFrame([("aB",), ("ab",), ("nobody",), (None,)], "device string")
    receipts = erase_devices(tab, pipe, requests, str(tmp_path / "first"))
    assert {tuple(r) for r in receipts.collect()} == {("ab", 3, 1, 2), ("nobody", 0, 0, 0)}

    kept = [spark.read.parquet(f"{tmp_path}/first/{t}_visit_lines.parquet") for t in ("tab", "pipe")]
    assert sorted(map(tuple, kept[0].collect())) == sorted(map(tuple, tab.where("src_file = 'g'").collect()))
    assert [r.line for r in kept[1].collect()] == ["zz\tab|1"]
    again = erase_devices(*kept, requests, str(tmp_path / "second"))
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0, 0)}


def test_new_catalog_adds_and_removes_devices(spark, tmp_path):
    def catalog(*ranked):
        rows = [(i, f"{rank}\tC\t{name}\tA\tAmes\tIA\tx\t9") for i, (rank, name) in enumerate(ranked)]
        return spark.createDataFrame(rows, "line_no long, line string")

    visits = [("x", "Rex"), ("y", "Odeon"), ("both", "Rex"), ("both", "Odeon"), ("n", "Nowhere")]
    tab = [("f", i, None, f"{d}\tt\t2025-05-01\tweekday\t{name}\tAmes\tIA") for i, (d, name) in enumerate(visits)]
    m = VenueMatching(spark.createDataFrame(tab, LINES), spark.createDataFrame([], LINES), catalog((1, "Rex"), (100, "Odeon")))
    changes = deliveries.catalog_changes(m, catalog((100, "Rex"), (1, "Odeon")))
    assert {tuple(r) for r in changes.collect()} == {
        ("group1", "x", "remove"), ("group1", "y", "add"), ("group2", "x", "add"), ("group2", "y", "remove"),
    }
    sizes = deliveries.deliver_actions(changes, str(tmp_path), deliveries.CATALOG_ACTIONS)
    assert {tuple(r) for r in sizes.collect()} >= {("group1", "add", 1), ("whole", "add", 0)}
    assert deliveries.catalog_changes(m, m.theater_lines).count() == 0


def test_cached_join_sides_are_released_and_wide_ones_are_not_broadcast(spark):
    large = spark.createDataFrame([(i % 3, i) for i in range(9)], "k int, v int")
    small = spark.createDataFrame([(0, "x" * 600), (1, "y" * 600)], "k int, w string")
    with released_join_sides():
        narrow = bounded_join(large, small, ["k"])
        assert small.storageLevel.useMemory and narrow.count() == 6
        wide = bounded_join(large, small, ["k"], max_broadcast_bytes=1000)
        assert "_salt" in wide._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(wide.collect()) == sorted(narrow.collect())
    assert not small.storageLevel.useMemory
