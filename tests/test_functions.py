"""Column expressions: field splitting, trimming, ranks, dates and the name score."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import fields, names
from marquee.functions.dates import strict_date

# Each row: left, right, shared tokens, left tokens, right tokens, score (6 places), accepted.
SCORE_CASES = [
    ["Grand Palace", "grand palace", 2, 2, 2, 1.0, True],
    ["Palace Grand", "Grand Palace 12", 2, 2, 3, 0.833333, True],
    ["Bijou", "Rialto", 0, 1, 1, 0.0, False],
    ["Cinema,", "Cinema", 0, 1, 1, 0.0, False],
    ["a a b", "a a c", 2, 3, 3, 0.666667, True],
    ["a a b", "a c", 1, 3, 2, 0.416667, True],
    ["a b c d e", "a v w x y", 1, 5, 5, 0.2, True],
    ["a b c d e", "a v w x y z", 1, 5, 6, 0.183333, False],
    ["a  b", "c  d", 1, 3, 3, 0.333333, True],
    [" a", "a", 1, 2, 1, 0.75, True],
    ["a  ", "a", 1, 1, 1, 1.0, True],
    ["", "", 1, 1, 1, 1.0, True],
    ["", "a", 0, 1, 1, 0.0, False],
    [" ", "a", 0, 0, 1, None, False],
]


def test_score_cases(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in SCORE_CASES], "l string, r string")
    lt, rt = names.name_tokens("l"), names.name_tokens("r")
    out = df.select(
        names.shared_tokens(lt, rt).alias("shared"),
        F.size(lt).alias("a"),
        F.size(rt).alias("b"),
        names.name_similarity("l", "r").alias("score"),
        names.is_accepted(names.name_similarity("l", "r")).alias("accepted"),
    ).collect()
    for case, row in zip(SCORE_CASES, out):
        assert (row.shared, row.a, row.b) == tuple(case[2:5]), case
        if case[5] is None:
            assert row.score is None, case
        else:
            assert row.score == pytest.approx(case[5], abs=5e-7), case
        assert row.accepted == case[6], case


def test_split_drops_only_trailing_empty_fields(spark):
    rows = [
        ("a\tb\t\t",),
        ("",),
        ("\t\t",),
        ("\ta\t\tb",),
        ('"q\t"',),
        ("x\t\r",),
    ]
    df = spark.createDataFrame(rows, "line string")
    got = [r.f for r in df.select(fields.split_fields("line", "\t").alias("f")).collect()]
    assert got == [["a", "b"], [], [], ["", "a", "", "b"], ['"q', '"'], ["x", "\r"]]


def test_pipe_separator_is_literal(spark):
    df = spark.createDataFrame([("a|b||",), ("a.b|c",)], "line string")
    got = [r.f for r in df.select(fields.split_fields("line", "|").alias("f")).collect()]
    assert got == [["a", "b"], ["a.b", "c"]]


def test_jvm_trim_removes_control_characters(spark):
    df = spark.createDataFrame([("\t IL \r",), ("\x00x\x1f",), (" a b ",)], "v string")
    got = [r.t for r in df.select(fields.jvm_trim("v").alias("t")).collect()]
    assert got == ["IL", "x", "a b"]


def test_strict_int(spark):
    values = ["12", " 7 ", "+3", "-4", "12.0", "n/a", "", "99999999999", "007"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(fields.strict_int("v").alias("i")).collect()]
    assert got == [12, 7, 3, -4, None, None, None, None, 7]


def test_strict_date(spark):
    values = ["2025-03-01", "2025-02-30", "2025-3-1", "unknown", "", " 2025-03-01", "20250301"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(strict_date("v").alias("d")).collect()]
    assert got == [dt.date(2025, 3, 1), None, None, None, None, None, None]


def test_block_key_keeps_null(spark):
    df = spark.createDataFrame([("Reno", "NV"), (None, "NV"), ("St. Louis", "mo ")], "c string, s string")
    got = [r.k for r in df.select(fields.block_key("c", "s").alias("k")).collect()]
    assert got == ["reno nv", None, "st. louis mo "]
