"""Exact deduplication of a growing corpus against immutable snapshots.

A snapshot keeps one row per distinct text and, per bucket of digests, a binary
fuse filter.  The digests of an incoming batch are grouped first, then screened
by the filters.  Only those that a filter lets through are looked up in the
snapshot, and a match counts once the texts themselves are equal.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import fuse_filter
from marquee.llm.tables import read_table, saved, sized_join

# Digests that one filter holds, about 0.2 MB, and the fewest filters of a snapshot.
FILTER_KEYS = 200_000
MIN_FILTERS = 64

DIGESTS = "doc_id long, text_sha256 string"


@dataclass(frozen=True)
class Snapshot:
    """An immutable part of the corpus, ready to screen later batches."""

    documents: DataFrame
    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of every row; A-Z count as a-z, a null text as empty."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [hashlib.sha256(x.lower()).hexdigest() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.string())], ["doc_id", "text_sha256"]
            )

    body = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), body).mapInArrow(digests, DIGESTS)


def text_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct text: the largest doc_id and the number of rows."""
    return digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)))


def take_snapshot(documents: DataFrame, digests: DataFrame) -> Snapshot:
    """Freeze ``documents``, whose ``digests`` are given, with the filters of their texts."""
    groups = saved(text_groups(digests), "snapshot_groups")
    buckets = max(MIN_FILTERS, -(-groups.count() // FILTER_KEYS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        blob = fuse_filter.build(rows["key"].to_numpy())
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [blob]})

    filters = (
        _bucketed(groups, buckets)
        .select("bucket", "key")
        .groupBy("bucket")
        .applyInPandas(build, "bucket long, filter binary")
    )
    return Snapshot(documents, groups, saved(filters, "snapshot_filters"), buckets)


def screened(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The groups of a batch that the snapshot's filters may hold."""

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        columns = ["text_sha256", "keep_id", "group_size"]
        if filters.empty:
            return rows.iloc[:0][columns]
        return rows[fuse_filter.contains(filters["filter"].iloc[0], rows["key"].to_numpy())][columns]

    return (
        _bucketed(groups, snapshot.buckets)
        .groupBy("bucket")
        .cogroup(snapshot.filters.groupBy("bucket"))
        .applyInPandas(screen, "text_sha256 string, keep_id long, group_size long")
    )


def _kept_texts(documents: DataFrame, matches: DataFrame, keep_id: str, name: str) -> DataFrame:
    text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    rows = documents.select(F.col("doc_id").alias(keep_id), text.alias(name))
    return sized_join(rows, matches.select("text_sha256", keep_id), keep_id).drop(keep_id)


def shared_texts(batch: DataFrame, groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Texts in both the batch and the snapshot, with the keep_id and size of the joint group."""
    known = snapshot.groups.select(
        "text_sha256", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")
    )
    matches = saved(screened(groups, snapshot).join(known, "text_sha256"), "matches")
    new = _kept_texts(batch, matches, "keep_id", "new_text")
    old = _kept_texts(snapshot.documents, matches, "old_id", "old_text")
    equal = new.join(old, "text_sha256").filter("new_text = old_text").select("text_sha256")
    # Texts that have no doc_id on one side cannot be fetched, so their digests decide.
    nameless = matches.filter("keep_id is null or old_id is null").select("text_sha256")
    equal = equal.union(nameless).distinct()
    return matches.join(equal, "text_sha256").select(
        "text_sha256",
        F.greatest("keep_id", "old_id").alias("joint_id"),
        (F.col("group_size") + F.col("old_size")).alias("joint_size"),
    )


def copied_texts(batch: DataFrame, digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Texts that have more than one row in the snapshot and the batch together.

    ``digests`` are those of ``batch``.  Returns text_sha256, is_new (the part that
    the row speaks for), keep_id and group_size.
    """
    groups = saved(text_groups(digests), "batch_groups")
    joint = saved(shared_texts(batch, groups, snapshot), "joint_groups")
    alone = [
        part.filter("group_size > 1")
        .join(joint, "text_sha256", "left_anti")
        .select("text_sha256", F.lit(is_new).alias("is_new"), "keep_id", "group_size")
        for part, is_new in ((snapshot.groups, False), (groups, True))
    ]
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("is_new")
    return alone[0].union(alone[1]).union(joint.select("text_sha256", both, "joint_id", "joint_size"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """For every row, which row of its text stays: doc_id, keep_id, group_size, kept, text_sha256.

    The older half of the table becomes a snapshot and the newer half the batch
    (doc_id grows with arrival, so the middle of its range parts them).  Texts are
    equal when only the case of A-Z differs, and a null text equals an empty one.
    The largest doc_id stays.  Rows that repeat a doc_id are answered one by one,
    and rows of a text without any doc_id all stay.  An empty table gives no rows.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_new = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(False))
    digests = saved(text_digests(docs).withColumn("is_new", is_new), "digests")
    snapshot = take_snapshot(docs.filter(~is_new), digests.filter("not is_new"))
    copies = saved(copied_texts(docs.filter(is_new), digests.filter("is_new"), snapshot), "copies")
    return sized_join(digests, copies, ["text_sha256", "is_new"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which row of each distinct text stays, for all documents."""
    return deduplicated(read_table(spark, base_dir, "documents"))
