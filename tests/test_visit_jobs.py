"""Jobs over visits on small rows, written for these tests, with results worked out by hand or by loops."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from marquee.operators import attribution, audit, shared_audience
from marquee.plans import VenueMatching, deliveries, sql_views
from marquee.plans.visit_history import VisitHistory
from marquee.sinks.market_csv import read_counts, read_markets, write_markets

LANDED = "src_file string, line_no long, received_at timestamp, line string"
MATCHED = "segment string, device string, date string"


def tab_line(device, date, name="Rex", city="Ames", state="IA"):
    return "\t".join([device, "idfa", date, "weekday", name, city, state])


def pipe_line(device, date, name="Rex", city="Ames", state="IA"):
    return "|".join([device, date, "weekday", "9", "1", "2", name, "x", "5", "1", city, state, "US", "ios"])


def test_views_answer_any_sql_of_the_session(spark):
    tab = spark.createDataFrame([("f", 1, None, tab_line("d", "", state=" IA ")), ("f", 2, None, "short")], LANDED)
    pipe = spark.createDataFrame([], LANDED)
    catalog = spark.createDataFrame([(1, "1\tC\tRex\tA\tAmes\tIA\tx\t$9 ")], "line_no long, line string")
    assert sql_views.register_views(VenueMatching(tab, pipe, catalog)) == ["feed_a", "feed_b", "catalog"]
    joined = spark.sql("SELECT f.device, c.boxoffice FROM feed_a f JOIN catalog c USING (name, city, state)")
    assert [tuple(r) for r in joined.collect()] == [("d", "$9")]
    found = {r.field: tuple(r)[3:] for r in sql_views.profile_view(spark.table("feed_a"), "feed_a").collect()}
    assert found["date"] == (1, 1, 1) and found["state"] == (1, 0, 1)
    empty = sql_views.profile_view(spark.table("feed_b"), "feed_b").collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0)] * 7


def test_theaters_share_devices_as_in_a_plain_loop(spark):
    draw = random.Random(4)
    seen = {(f"d{draw.randint(0, 60)}", draw.randint(1, 40)) for _ in range(400)}
    # Ids that stand for many devices are seen at every theater, more of them than a mask has bits.
    seen |= {(f"all{i}", theater) for i in range(70) for theater in range(1, 41)}
    devices = defaultdict(set)
    for device, theater in seen:
        devices[theater].add(device)
    expected = set()
    for one, own in devices.items():
        shared = sorted((-len(own & other), line) for line, other in devices.items() if line != one and own & other)
        expected |= {(one, i, line, -n, -n / len(own)) for i, (n, line) in enumerate(shared[:5], 1)}
    rows = spark.createDataFrame([*seen, *list(seen)[:50]], "device string, line_no long")
    index = shared_audience.theaters_of_devices(rows)
    for share in (0.0, 1 / 8, 1.0):
        found = shared_audience.theaters_sharing_audience(index, 40, dense_share=share).collect()
        assert set(map(tuple, found)) == expected


def test_landing_a_file_again_changes_no_visit(spark, tmp_path):
    early, late = dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 9)
    first = [
        ("a/dt=2025-03-01/v", 1, late, tab_line("d", "2025-03-01")),
        ("a/dt=2025-03-01/v", 2, None, tab_line("d", "2025-03-01")),
        ("a/dt=2025-03-01/v", 3, late, tab_line("e", "2025-02-28")),
        ("a/dt=2025-03-01/v", 4, late, tab_line("e", "unknown")),
        ("a/dt=2025-03-01/v", 5, late, "too\tshort"),
        ("a/dt=2025-03-01/v", 6, late, ""),
    ]
    second = [("a/dt=2025-03-02/v", 1, early, tab_line("d", "2025-03-01"))]
    pipe = spark.createDataFrame([("b/dt=2025-03-01/v", 1, late, pipe_line("d", "2025-03-03"))], LANDED)

    def rows(history):
        return sorted((r.feed, r.device, str(r.visit_date), r.lines, r.first_received) for r in history.visits().collect())

    history = VisitHistory(spark, str(tmp_path))
    history.update(spark.createDataFrame(first, LANDED), pipe)
    before = rows(history)
    assert before == [
        ("a", "d", "2025-03-01", 2, late),
        ("a", "e", "2025-02-28", 1, late),
        ("b", "d", "2025-03-03", 1, late),
    ]
    reasons = {(r.line_no, r.reason) for r in history.quarantine().collect()}
    assert reasons == {(4, "undated"), (5, "short"), (6, "blank")}

    again = spark.createDataFrame(first * 2, LANDED)
    days = [dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 3)]
    assert history.update(again, pipe, [dt.date(2025, 3, 1)]) == days
    assert rows(history) == before
    assert history.quarantine().count() == 3

    def files(day):
        return sorted(os.listdir(tmp_path / "visits" / f"visit_date={day}"))

    others = files("2025-02-28"), files("2025-03-03")
    both = spark.createDataFrame(first + second, LANDED)
    assert history.update(both, pipe, [dt.date(2025, 3, 2)]) == [dt.date(2025, 3, 1)]
    assert rows(history) == [("a", "d", "2025-03-01", 3, early), *before[1:]]
    assert (files("2025-02-28"), files("2025-03-03")) == others


def test_states_with_any_characters_have_folders_of_their_own(spark, tmp_path):
    long = "É" * 300
    states = ["", " ", "CA", "A/B", "A%2FB", "A!2FB", "~", ".", "..", "*", "A B", "A+B", "NULL", "\\N", "漢", long, long + "X"]
    states += ["__HIVE_DEFAULT_PARTITION__", "01", "1", "A=B", "A:B", '"', "\t"]
    rows = [("whole", state, device) for state in states for device in (" d ", "", 'q"q', "x" + state[:3])]
    frame = spark.createDataFrame([*rows, ("group1", "OLD", "d")], "segment string, state_key string, device string")
    write_markets(frame.distinct(), str(tmp_path))
    frame = frame.where("segment = 'whole'").distinct()
    counts = write_markets(frame, str(tmp_path))
    assert set(map(tuple, read_markets(spark, str(tmp_path)).collect())) == set(rows)
    assert os.listdir(tmp_path / "devices").count("segment=group1") == 0
    folders = [f for f in os.listdir(tmp_path / "devices" / "segment=whole") if f.startswith("state=")]
    assert len(folders) == len(states) and "state=CA" in folders
    assert {r.state_key: r.devices for r in counts.collect()} == {
        state: len({d for _, s, d in rows if s == state}) for state in states
    }
    assert read_counts(spark, str(tmp_path)).count() == len(states)


def test_lists_of_a_week_and_of_one_theater(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "1\tC\tRex\tA\tAmes\tIA\tx\t9"), (2, "300\tC\tOdeon\tA\tAmes\tIA\tx\t9")], "line_no long, line string")
    tab = [("x", "2025-08-14", "Rex"), (" y", "2025-08-01", "Rex"), ("z", "2025-08-14", "Rex"), ("z", "2025-08-07", "REX")]
    pipe = [("x", "2025-05-01", "REX"), ("z", "2025-08-15", "Odeon")]
    m = VenueMatching(
        spark.createDataFrame([("f", i, None, tab_line(*v)) for i, v in enumerate(tab)], LANDED),
        spark.createDataFrame([("g", i, None, pipe_line(*v)) for i, v in enumerate(pipe)], LANDED),
        catalog,
    )
    # x was at one theater for both partners, under two spellings; z at two different ones.
    overlap = attribution.same_theater_overlap(m.visits, m.best)
    assert set(map(tuple, overlap.collect())) == {("group1", "x", 1), ("whole", "x", 1)}
    sizes = deliveries.deliver_same_theater_overlap(overlap, str(tmp_path / "same"))
    assert dict(map(tuple, sizes.collect())) == {"group1": 1, "group2": 0, "group3": 0, "whole": 1}

    changes = deliveries.weekly_changes(m, "2025-08-15")
    expected = {("x", "add"), (" y", "remove"), ("z", "keep")}
    assert {(r.device, r.action) for r in changes.where("segment = 'whole'").collect()} == expected
    sizes = deliveries.deliver_actions(changes, str(tmp_path / "week")).collect()
    assert len(sizes) == 12 and {r.devices for r in sizes if r.segment == "group2"} == {0}
    (empty,) = (tmp_path / "week" / "group2" / "add").glob("part-*.csv")
    assert empty.read_text() == "device\n"
    (removed,) = (tmp_path / "week" / "whole" / "remove").glob("part-*.csv")
    assert removed.read_text() == "device\n y\n"


def test_devices_in_different_case_are_linked(spark):
    rows = [("AB", "a"), ("ab", "b"), ("Cd", "a"), ("Cd", "b"), ("cd", "b"), ("12", "a"), ("12", "b"), ("Xx", "a"), ("xx", "a")]
    visits = spark.createDataFrame([*rows, rows[0]], "device string, feed string")
    links = audit.device_case_links(visits).select(
        "device_key", "spellings_a", "visits_a", "spellings_b", "visits_b", "lost"
    )
    assert [tuple(r) for r in links.orderBy("device_key").collect()] == [
        ("ab", ["AB"], 2, ["ab"], 1, True),
        ("cd", ["Cd"], 1, ["Cd", "cd"], 2, False),
    ]
    assert dict(map(tuple, audit.case_link_summary(visits, links).collect())) == {"exact": 2, "lost": 1}
