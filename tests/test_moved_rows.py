"""Jobs over all visits move each row between tasks as rarely as they can."""

from collections import defaultdict
from itertools import product

from marquee.operators.cohorts import audience_cube
from marquee.operators.joins import bounded_join
from marquee.operators.lookalike import lookalike_devices
from marquee.plans import incremental
from marquee.plans.visit_history import delivered_visits


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_cube_counts_devices_without_copies_of_their_rows(spark, capsys):
    places = product(["d1", "d2", "d3"], ["NY", "ny ", "OH", ""], ["weekday", "weekend"], ["2025-08-04", "2025-08-06", "2025-08-12"])
    rows = [("whole", *row) for i, row in enumerate(places) if i % 5 < 2 or row[0] == "d1"] * 2
    matched = spark.createDataFrame(rows, "segment string, device string, state string, daytype string, date string")
    cube = audience_cube(matched)
    devices, visits = defaultdict(set), defaultdict(int)
    for _, device, state, daytype, date in rows:
        values = (state.strip().upper(), daytype, "2025-08-11" if date == "2025-08-12" else "2025-08-04")
        for shown in product([True, False], repeat=3):
            key = tuple(value if show else None for value, show in zip(values, shown, strict=True))
            devices[key].add(device)
            visits[key] += 1
    found = {(r.state_key, r.daytype_key, r.week and str(r.week)): (r.devices, r.visits) for r in cube.collect()}
    assert found == {key: (len(devices[key]), visits[key]) for key in visits}
    assert "Expand" not in plan_of(cube, capsys)


def test_lookalikes_do_not_copy_the_members_of_a_large_segment(spark, monkeypatch, capsys):
    monkeypatch.setitem(bounded_join.__kwdefaults__, "max_broadcast_rows", 0)
    rows = [("m1", "Troy"), ("m2", "Troy"), ("x", "Troy"), ("x", "Troy"), ("y", "Rome"), ("y", "Rome")]
    visits = spark.createDataFrame([(*row, "NY") for row in rows], "device string, city string, state string")
    segments = spark.createDataFrame([("group1", "m1"), ("group1", "m2")], "segment string, device string")
    found = lookalike_devices(visits, segments)
    assert [(r.device, round(r.score, 3), r.visits) for r in found.collect()] == [("x", 0.667, 2)]
    copied = [line for line in plan_of(found, capsys).splitlines() if "Generate explode" in line]
    assert copied and not any("device" in line for line in copied)


def test_delivered_visits_are_moved_once(spark, capsys):
    columns = "feed string, device string, date string, daytype string, name string, city string, state string, os string"
    visit = ("a", "d1", "2025-08-04", "weekday", "Plaza", "Troy", "NY", None)
    lines = [(*visit, f"a/dt=2025-08-0{day}/f", line, None) for day, line in [(5, 1), (5, 1), (5, 2), (6, 1)]]
    found = delivered_visits(spark.createDataFrame(lines, f"{columns}, src_file string, line_no long, received_at timestamp"))
    assert plan_of(found, capsys).count("Exchange hashpartitioning") == 1
    assert sorted((str(r.delivery_day), r.lines) for r in found.collect()) == [("2025-08-05", 2), ("2025-08-06", 1)]


def test_rows_of_touched_devices_are_found_without_moving_the_others(spark, capsys):
    rows = spark.createDataFrame([("d1", 1), ("d2", 2), ("d2", 3)], "device string, lines long")
    touched = rows.where("lines = 2").selectExpr(incremental.DEVICE_HASH)
    for how, expected in (("left_semi", [2, 3]), ("left_anti", [1])):
        found = incremental._of_devices(rows, touched, how)
        assert found.columns == rows.columns and sorted(r.lines for r in found.collect()) == expected
        assert "Exchange hashpartitioning" not in plan_of(found, capsys)
