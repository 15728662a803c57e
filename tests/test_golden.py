"""End to end from raw delivered files to CSV folders, on a small hand-made fixture.

All lines are made up for the test: device ids, venues and cities are invented.
"""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import segments
from marquee.plans import MatchParams, VenueMatching
from marquee.plans.reports import run_segment_export
from marquee.sinks.segment_csv import read_segments

CATALOG = [
    "seq\tcircuit\tname\taddress\tcity\tstate\tarea\tboxoffice",
    "1\tc1\tGrand Palace 12\t1 Main St\tSpringfield\tIL\tmid\t900",
    "99\tc1\tStarlight Drive In\t2 Main St\tSpringfield\tIL\tmid\t800",
    "100\tc2\tHarbor Cinema\t3 Dock Rd\tPortland\tOR\twest\t700",
    "249\tc2\tO'Neil Playhouse\t4 Elm St\tAustin\tTX\tsouth\t600",
    "250\tc3\tLakeside Cinema\t5 Lake Rd\tPortland\tOR\twest\t500",
    "501\tc3\tOld Town Art Film House\t6 Oak St\tDenver\tCO\twest\t400",
    "n/a\tc4\tRialto\t7 Pine St\tBoise\tID\twest\t300",
    "5\tc4\tBijou\t8 Ash St\tAustin\tTX\tsouth\t",
]
FEED_A = [
    "d01\tt\t2017-03-15\tweekday\tGRAND PALACE\tSPRINGFIELD\til",
    "d01\tt\t2017-03-08\tweekday\tGRAND PALACE\tSPRINGFIELD\til",
    "d02\tt\t2017-03-09\tweekday\tStarlight\tSpringfield\tIL",
    "d03\tt\t2017-03-02\tweekday\tHarbor Cinema\tPortland\tOR\textra",
    "d04\tt\t2017-03-01\tweekday\tGRAND PALACE\tReno\tNV",
    "d05\tt\t2017-03-16\tweekday\tMile High Movie Tavern House\tDenver\tCO",
    "d06\tt\t2017-03-11\tweekend\tRialto\tBoise\tID ",
    "d07\tt\tunknown\tweekday\tBijou\tAustin\tTX",
    "d08\tt\t2017-03-10\tweekday\tHarbor Cinema\tPortland\t",
    "too\tshort",
    "",
]
FEED_B = [
    "d01|2017-03-14|weekday|x|x|x|Grand Palace 12|x|x|x|Springfield|IL|x|ios",
    "d03|2017-03-14|weekday||||O'Neil Playhouse||||Austin|TX||android",
    'd07|2017-03-14|weekday|x|x|x|"Bijou|x|x|x|Austin|TX|x|ios',
    "d09|2017-03-14|weekday|x|x|x|Lakeside|x|x|x|Portland|OR|x| ",
    "d10|2017-03-14|weekday|x|x|x|Starlight|x|x|x|Reno|NV|x|ios",
    "d11|2017-03-14|weekday|x|x|x|Rialto|x|x|x|Boise|ID |x|ios",
    "d12|2017-03-14|weekday|x|x|x|Lakeside|x|x|x|Portland|OR|x|",
]

EXPECTED = {
    "name": {"group1": "d01 d02 d04", "group2": "d03", "group3": "d03 d05 d09",
             "whole": "d01 d02 d03 d04 d05 d06 d09"},
    "venue": {"group1": "d01 d02", "group2": "d03", "group3": "d03 d05 d09",
              "whole": "d01 d02 d03 d05 d06 d09"},
    "one_per_block": {"group1": "d02", "group2": "d03", "group3": "d03 d05 d09",
                      "whole": "d02 d03 d05 d06 d09"},
    "overlap": {"group1": "d01", "group2": "d03", "group3": "", "whole": "d01 d03"},
}


def _as_sets(df):
    out = {s: set() for s in ("group1", "group2", "group3", "whole")}
    for row in df.collect():
        out[row.segment].add(row.device)
    return out


def _expected(kind):
    return {s: set(v.split()) for s, v in EXPECTED[kind].items()}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    with open(root / "theaters.txt", "w") as f:
        f.write("\n".join(CATALOG) + "\n")
    os.makedirs(root / "a")
    os.makedirs(root / "b")
    with gzip.open(root / "a" / "part-0.tsv.gz", "wt") as f:
        f.write("\n".join(FEED_A) + "\n")
    with gzip.open(root / "b" / "part-0.csv.gz", "wt") as f:
        f.write("\n".join(FEED_B) + "\n")
    return root


@pytest.fixture(scope="module")
def job(spark, raw_dir):
    return VenueMatching.from_text(
        spark, f"{raw_dir}/a/*.gz", f"{raw_dir}/b/*.gz", f"{raw_dir}/theaters.txt"
    )


def test_rows_kept(job):
    assert job.catalog.count() == 8
    assert job.feed_a.count() == 8
    assert job.feed_b.count() == 6


def test_default_segments(job):
    assert _as_sets(job.segments("name")) == _expected("name")


def test_strict_venue_segments(job):
    assert _as_sets(job.segments("venue")) == _expected("venue")


def test_one_per_block_segments(job):
    assert _as_sets(job.with_params(one_per_block=True).segments("name")) == _expected(
        "one_per_block"
    )


def test_overlap_by_segment(job):
    assert _as_sets(segments.feed_overlap_segments(job.matched("name"))) == _expected("overlap")


def test_export_round_trip_and_rerun(spark, job, tmp_path):
    out = str(tmp_path / "segments")
    sizes = {r.segment: r.devices for r in run_segment_export(job, out).collect()}
    assert sizes == {s: len(v) for s, v in _expected("name").items()}
    assert _as_sets(read_segments(spark, out)) == _expected("name")
    for name in ("group1", "group2", "group3", "whole"):
        parts = [p for p in os.listdir(f"{out}/{name}") if p.endswith(".csv")]
        assert len(parts) == 1
        with open(f"{out}/{name}/{parts[0]}") as f:
            assert f.readline() == "device\n"
    # A rerun with a stricter threshold replaces every folder completely.
    strict = job.with_params(threshold=0.9)
    run_segment_export(strict, out)
    assert _as_sets(read_segments(spark, out)) == _as_sets(strict.segments("name"))


def test_padded_ids_survive_export(spark, tmp_path):
    # Made-up ids with spaces, quotes, commas and an empty id.
    ids = [" d1", "d1", "d1 ", 'q"x,y', ""]
    df = spark.createDataFrame([("whole", d) for d in ids], "segment string, device string")
    from marquee.sinks.segment_csv import write_segments

    out = str(tmp_path / "ids")
    write_segments(df, out)
    back = read_segments(spark, out).where(F.col("segment") == "whole")
    assert sorted(r.device for r in back.collect()) == sorted(ids)
    empty = read_segments(spark, out).where(F.col("segment") == "group1")
    assert empty.count() == 0


def test_params_are_used(job):
    looser = job.with_params(threshold=0.0)
    assert looser.params == MatchParams(threshold=0.0)
    assert looser.segments("name").count() >= job.segments("name").count()
