"""Comparing rows that share a bucket, and the groups that their links form.

Buckets are compared inside tasks, in blocks of bounded size, so a crowded
bucket is spread over many tasks and its pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved, sized_join
from marquee.operators import components


def deal_blocks(
    rows: DataFrame, bucket: str, member: str, block_rows: int, carried: DataFrame
) -> DataFrame:
    """Copy each row to every pair of blocks of its bucket that it takes part in.

    Buckets of one row are left out.  A bucket of up to ``block_rows`` rows is one
    block.  A larger one is split by a hash of ``member`` and each two of its
    blocks meet once.  Adds ``task_key`` (rows to compare share it), ``block``
    (the row's own) and ``same`` (true where a block meets itself).
    ``carried`` has what the comparison needs of each ``member``; only rows that meet
    another get it.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    dealt = (
        rows.join(sizes, bucket)
        .withColumn("_blocks", F.ceil(F.col("_n") / block_rows).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(member, F.lit(7)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    low, high = F.least("block", "_other"), F.greatest("block", "_other")
    keyed = saved(
        dealt.withColumn("task_key", F.xxhash64(bucket, low, high))
        .withColumn("same", F.col("block") == F.col("_other"))
        .drop("_n", "_blocks", "_other"),
        "dealt",
    )
    return sized_join(carried, keyed, member).repartition("task_key").sortWithinPartitions("task_key")


def whole_groups(frames: Iterator[pd.DataFrame], key: str = "task_key") -> Iterator[pd.DataFrame]:
    """Batches sorted by ``key``, cut anew so that rows of one key stay together."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        rest = frame.iloc[cut:].reset_index(drop=True)
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def pairs_at_distance(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows to compare, once each, in steps that need little memory."""
    keys, block, same = (frame[c].to_numpy() for c in ("task_key", "block", "same"))
    for step in range(1, len(keys)):
        left = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(left):
            return
        right = left + step
        meet = same[left] | (block[left] != block[right])
        yield left[meet], right[meet]


def component_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node that each reaches over the given edges."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for ends in (left, right, label[left], label[right]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def star_edges(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, smallest node) that connect the same ids as the given index pairs do."""
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    label = component_labels(len(ids), place[left], place[right])
    ranked = ids[order]
    moved = ranked[label] != ranked
    return ranked[moved], ranked[label][moved]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``edges`` has the columns ``node`` and ``other``.  Nodes that are the smallest of their
    component have no row.
    """
    return components.connected_components(edges, lambda table: saved(table, "components"))
