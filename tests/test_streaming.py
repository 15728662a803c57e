"""Streams over chunked landings converge to the batch results whatever the batching."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.operators import audit
from marquee.plans import VenueMatching, audits, reports, streams
from marquee.plans.incremental import SegmentMembership
from marquee.operators.venues import assign_tiers
from marquee.sources import parse_catalog, read_landed
from marquee.streaming import audit as audit_stream
from marquee.streaming import segments as seg_stream
from marquee.streaming.daily_reach import DailyReachStream


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The landed tables split into files by delivery month, one folder per feed."""
    root = tmp_path_factory.mktemp("landing")
    for source, table in (("a", "tab"), ("b", "pipe")):
        lines = read_landed(spark, small_dir, source).withColumn(
            "_month", F.substring(F.regexp_extract("src_file", r"dt=(\d{4}-\d{2})", 1), 6, 2)
        )
        months = sorted(r._month for r in lines.select("_month").distinct().collect())
        for i, month in enumerate(months):
            chunk = lines.where(F.col("_month") == month).drop("_month")
            chunk.coalesce(1).write.parquet(str(root / table / f"chunk={i:02d}"))
    return root


def _stream(spark, folder, schema, per_trigger):
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", per_trigger)
        .parquet(folder)
    )


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_stream_segments_equal_batch(spark, small_dir, landing, tmp_path, per_trigger):
    schema = read_landed(spark, small_dir, "a").schema
    tab = _stream(spark, str(landing / "tab"), schema, per_trigger)
    pipe = _stream(spark, str(landing / "pipe"), schema, per_trigger)
    job = seg_stream.SegmentStream(str(tmp_path / "job"))
    catalog = read_landed(spark, small_dir, "catalog")
    seg_stream.start_segment_stream(tab, pipe, catalog, job).awaitTermination()
    seg_stream.start_quarantine_stream(tab, pipe, job).awaitTermination()
    seg_stream.start_size_stream(spark, job).awaitTermination()
    m = VenueMatching.from_landed(spark, small_dir)
    streamed = spark.read.parquet(job.segments)
    assert sorted(streamed.collect()) == sorted(m.segments().collect())
    assert sorted(seg_stream.read_sizes(spark, job).collect()) == sorted(m.sizes().collect())
    # A restart with nothing new to read repeats nothing.
    seg_stream.start_segment_stream(tab, pipe, catalog, job).awaitTermination()
    assert spark.read.parquet(job.segments).count() == streamed.count()


def test_stream_audit_equals_batch(spark, small_dir, landing, tmp_path):
    schema = read_landed(spark, small_dir, "a").schema
    tab = _stream(spark, str(landing / "tab"), schema, 2)
    pipe = _stream(spark, str(landing / "pipe"), schema, 2)
    root = str(tmp_path / "audit")
    for q in audit_stream.start_audit_streams(tab, pipe, root):
        q.awaitTermination()
    batch = audit.delivery_load_audit(
        audit.landed_lines(read_landed(spark, small_dir, "a"), read_landed(spark, small_dir, "b"))
    )
    assert sorted(audit_stream.read_audit(spark, root).collect()) == sorted(batch.collect())


def test_incremental_upsert_is_idempotent_and_resumable(spark, small_dir, tmp_path):
    tab = read_landed(spark, small_dir, "a")
    pipe = read_landed(spark, small_dir, "b")
    catalog = read_landed(spark, small_dir, "catalog")
    root = str(tmp_path / "members")
    table = SegmentMembership(spark, root, catalog)
    table.merge_pending(tab, pipe, days_per_step=60)
    first = sorted(table.membership().collect())
    # Re-merging a merged day changes nothing; a new handle on the folder resumes.
    merged = sorted(table.merged_days())
    assert table.merge(tab, pipe, merged[:1]) == []
    again = SegmentMembership(spark, root, catalog)
    assert again.merge_pending(tab, pipe, days_per_step=60) == []
    assert sorted(again.membership().collect()) == first
    m = VenueMatching.from_landed(spark, small_dir)
    expected = (
        m.matched("name")
        .groupBy("feed", "segment", "src_file", "line_no", "device")
        .agg(F.min("received_at").alias("r"))
        .groupBy("segment", "device")
        .agg(F.min("r").alias("first_received"), F.count(F.lit(1)).alias("selected_visits"))
    )
    assert first == sorted(expected.collect())


@pytest.fixture(scope="module")
def table_folders(spark, small_dir, tmp_path_factory):
    """The landed tables as Spark writes them: folders of several part files."""
    base = tmp_path_factory.mktemp("folders")
    for table in ("tab_visit_lines", "pipe_visit_lines", "theater_lines"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{base}/{table}.parquet")
    return str(base)


@pytest.mark.parametrize(
    "streamed,batch",
    [
        (streams.streamed_theater_segments, lambda s, d: VenueMatching.from_landed(s, d).segments("name")),
        (streams.streamed_segment_sizes, reports.segment_device_counts),
        (streams.streamed_delivery_audit, audits.delivery_audit),
        (
            streams.streamed_rejected_lines,
            lambda s, d: reports.quarantined_lines(s, d).where("source in ('a', 'b')"),
        ),
    ],
    ids=["segments", "sizes", "audit", "rejected"],
)
def test_streams_read_whole_tables(spark, small_dir, table_folders, streamed, batch):
    expected = batch(spark, small_dir)
    wanted = Counter(map(tuple, expected.collect()))
    assert wanted
    assert Counter(map(tuple, streamed(spark, table_folders).select(expected.columns).collect())) == wanted


def test_stream_of_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        streams.streamed_rejected_lines(spark, str(tmp_path))


def test_upsert_counts_files_that_land_late(spark, small_dir, tmp_path):
    tab, pipe, catalog = (read_landed(spark, small_dir, s) for s in ("a", "b", "catalog"))
    early = F.coalesce(F.col("received_at") < "2025-07-01", F.lit(False))
    late = SegmentMembership(spark, str(tmp_path / "late"), catalog)
    late.merge_pending(tab.where(early), pipe.where(early), days_per_step=None)
    late.merge_pending(tab, pipe, days_per_step=40)
    once = SegmentMembership(spark, str(tmp_path / "once"), catalog)
    once.merge_pending(tab, pipe, days_per_step=None)
    assert sorted(late.membership().collect()) == sorted(once.membership().collect())

    # Under another catalog, days merged before are computed again.
    fewer = catalog.where("line_no % 2 = 0")
    renewed = SegmentMembership(spark, str(tmp_path / "late"), fewer)
    assert renewed.merge_pending(tab, pipe, days_per_step=None)
    fresh = SegmentMembership(spark, str(tmp_path / "fresh"), fewer)
    fresh.merge_pending(tab, pipe, days_per_step=None)
    rows = sorted(renewed.membership().collect())
    assert rows == sorted(fresh.membership().collect()) != sorted(once.membership().collect())


def test_upsert_of_single_days_touches_only_their_devices(spark, tmp_path):
    def landed(rows, sep):
        lines = [(f"x/dt=2025-03-0{day}/f{n}", n, None, sep.join(fields)) for n, (day, *fields) in enumerate(rows)]
        return spark.createDataFrame(lines, "src_file string, line_no long, received_at timestamp, line string")

    def visit(day, device, name, city):
        return (day, device, "idfa", "2025-03-01", "weekday", name, city, "NY")

    catalog = spark.createDataFrame(
        [(1, "1\tC\tGrand Plaza\tStreet\tTroy\tNY\tArea\t10")], "line_no long, line string"
    )
    none = landed([], "|")
    # The name is accepted only on day 2, in Troy; device d1 used it in another city the day before.
    rows = [visit(1, "d1", "Grand Plaza", "Rome"), visit(1, "d2", "Elsewhere", "Troy"), visit(2, "d3", "Grand Plaza", "Troy")]
    table = SegmentMembership(spark, str(tmp_path / "days"), catalog)
    assert len(table.merge_pending(landed(rows[:2], "\t"), none)) == 1
    assert table.membership().count() == 0
    assert len(table.merge_pending(landed(rows, "\t"), none)) == 1
    both = {("group1", "d1", 1), ("whole", "d1", 1), ("group1", "d3", 1), ("whole", "d3", 1)}
    current = table.membership().select("segment", "device", "selected_visits")
    assert {tuple(r) for r in current.collect()} == both
    # Rows of untouched devices are carried over as they are stored.
    stored = table._path("members", 1)
    marked = table.membership().withColumn("selected_visits", F.col("selected_visits") + 100).collect()
    spark.createDataFrame(marked, table.membership().schema).write.mode("overwrite").parquet(stored)
    table.merge_pending(landed([*rows, visit(3, "d3", "Grand Plaza", "Troy")], "\t"), none)
    counts = {r.device: r.selected_visits for r in table.membership().collect()}
    assert counts == {"d1": 101, "d3": 2}


@pytest.mark.parametrize("per_trigger", [2, 5])
def test_daily_reach_does_not_depend_on_batches_or_restarts(spark, small_dir, landing, tmp_path, per_trigger):
    schema = read_landed(spark, small_dir, "a").schema
    tiers = assign_tiers(parse_catalog(read_landed(spark, small_dir, "catalog")))
    job = DailyReachStream(spark, str(tmp_path / "job"), tiers)
    take_in, failures = job.take_in, [1]

    def stops_once(lines, batch):
        take_in(lines, batch)
        if batch in failures:
            failures.clear()
            raise RuntimeError("made up for the test: stopped before the batch was committed")

    job.take_in = stops_once
    feeds = [_stream(spark, str(landing / table), schema, per_trigger) for table in ("tab", "pipe")]
    with pytest.raises(StreamingQueryException):
        job.start(*feeds).awaitTermination()
    resumed = DailyReachStream(spark, str(tmp_path / "job"), tiers)
    resumed.start(*feeds).awaitTermination()

    visits = VenueMatching.from_landed(spark, small_dir).matched()
    dated = visits.withColumn("visit_date", strict_date("date")).where("visit_date is not null")
    on_time = dated.where("received_at < timestamp(date_add(visit_date, 4))")
    batch = on_time.groupBy("segment", "visit_date").agg(F.count_distinct("device"), F.count("*"))
    expected = {tuple(r) for r in batch.collect()}
    last = visits.agg(F.max("received_at")).first()[0].date() - dt.timedelta(4)
    assert {tuple(r) for r in resumed.reach().collect()} == {r for r in expected if r[1] <= last}
    resumed.close_all()
    assert {tuple(r) for r in resumed.reach().collect()} == expected
    both = VenueMatching.from_landed(spark, small_dir).visits.where(strict_date("date").isNotNull())
    late = both.where("received_at is null or received_at >= timestamp(date_add(date(date), 4))")
    assert resumed.late_lines().count() == late.count() > 0


def test_a_day_is_published_when_its_allowance_has_passed(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "1\tC\tRex\tA\tAmes\tIA\tx\t9")], "line_no long, line string")
    job = DailyReachStream(spark, str(tmp_path), assign_tiers(parse_catalog(catalog)))

    def land(batch, *rows):
        lines = [
            ("a", "f", i, received, "\t".join([device, "idfa", date, "weekday", name, city, "IA"]))
            for i, (received, device, date, name, city) in enumerate(rows)
        ]
        job.take_in(spark.createDataFrame(lines, "feed string, src_file string, line_no long, received_at timestamp, line string"), batch)
        return {(r.segment, r.visit_date.day, r.devices, r.visits) for r in job.reach().where("segment = 'whole'").collect()}

    day = [dt.datetime(2025, 3, d) for d in range(1, 12)]
    almost = day[4] - dt.timedelta(seconds=1)
    assert land(0, (almost, "x", "2025-03-01", "Rex", "Ames"), (almost, "x", "2025-03-02", "Rex", "Ames")) == set()
    # Midnight after the third day closes the first, and is itself too late for it.
    assert land(1, (day[4], "y", "2025-03-01", "Rex", "Ames"), (None, "z", "2025-03-01", "Rex", "Ames")) == {("whole", 1, 1, 1)}
    assert {r.device for r in job.late_lines().collect()} == {"y", "z"}
    # A line that was read late but landed on time changes the closed day; batches may be repeated.
    for _ in range(2):
        assert land(2, (day[1], "y", "2025-03-01", "rex", "Reno"), (day[5], "z", "2025-03-09", "Rex", "Ames")) == {
            ("whole", 1, 1, 1),
            ("whole", 2, 1, 1),
        }
    # The name "rex" is accepted only now, and selects the earlier visit elsewhere too.
    assert ("whole", 1, 2, 2) in land(3, (day[6], "q", "2025-03-05", "rex", "Ames"))
