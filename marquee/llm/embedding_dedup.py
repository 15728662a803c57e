"""Near-duplicate vectors through binary codes learned by iterative quantisation.

A rotation is learned under which the signs of the components lose least of a vector.
The sign bits are cut into the keys of several hash tables.  Vectors of one label that
agree on any key are compared by the cosine of the original vectors.  The number of
tables follows from the chance that two vectors at the threshold disagree on a bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.links import (
    connected_components,
    deal_blocks,
    pairs_at_distance,
    star_edges,
    whole_groups,
)
from marquee.llm.tables import read_table, saved, sized_join

THRESHOLD = 0.98
# Vectors that the rotation is learned from; every vector is indexed.
SAMPLE_ROWS = 20_000
ROUNDS = 40
# Share of pairs at the threshold itself that all tables together may miss.
MISSED = 0.002
BLOCK_ROWS = 1024


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = ROUNDS) -> np.ndarray:
    """Iterative quantisation: alternate between the signs and the rotation that fits them."""
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    turned = vectors @ axes
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        signs = np.where(turned @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ turned)
        rotation = (left @ right).T
    return axes @ rotation


def key_layout(rows: int, size: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """(bits of a key, tables): keys get longer with the rows, so that buckets stay small."""
    bits = min(max(8, round(math.log2(max(rows, 2))) - 4), 30, size)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def table_keys(vectors: np.ndarray, rotations: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The key of each vector in each table; a rotation serves as many tables as it has bits for."""
    each = rotations.shape[2] // bits
    weights = 1 << np.arange(bits, dtype=np.int64)
    keys = []
    for rotation in rotations:
        signs = (vectors @ rotation >= 0)[:, : each * bits].reshape(len(vectors), each, bits)
        keys.append(signs @ weights)
    return np.concatenate(keys, axis=1)[:, :tables]


def usable(vector: Column) -> Column:
    """True for finite vectors other than zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


class BinaryCodes:
    """The keys of vectors of any length, with rotations learned from a sample for each length.

    Where the sample has no vectors of a length, the rotations are random, which needs no more tables.
    """

    def __init__(self, rows: int, sample: list[np.ndarray]):
        self.rows = rows
        self.by_size: dict[int, np.ndarray] = {}
        for size in {len(vector) for vector in sample}:
            vectors = np.stack([vector for vector in sample if len(vector) == size]).astype(float)
            self.by_size[size] = self._rotations(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    def _rotations(self, vectors: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        bits, tables = key_layout(self.rows, size)
        return np.stack([learn_rotation(vectors, seed) for seed in range(-(-tables // (size // bits)))])

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        if size not in self.by_size:
            self.by_size[size] = self._rotations(np.eye(size))
        return table_keys(vectors, self.by_size[size], *key_layout(self.rows, size))


def of_one_length(frame: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Parts of the frame whose vectors are equally long, in the frame's order, with their vectors."""
    lengths = frame["embedding"].map(len)
    for length in lengths.unique():
        part = frame[lengths == length].reset_index(drop=True)
        yield part, np.frombuffer(b"".join(part["embedding"])).reshape(len(part), -1)


def compared_part(frame: pd.DataFrame, vectors: np.ndarray) -> pd.DataFrame:
    """Link counts, and edges that connect what is linked, of rows with these unit vectors."""
    keys, label = np.stack(frame["keys"]), frame["label"].to_numpy()
    table, ids = frame["table"].to_numpy(), frame["class_id"].to_numpy()
    lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for left, right in pairs_at_distance(frame):
        first = (keys[left] == keys[right]).argmax(1) == table[left]
        left, right = left[first], right[first]
        cosine = np.einsum("ij,ij->i", vectors[left], vectors[right])
        linked = (cosine >= THRESHOLD) & (label[left] == label[right])
        lefts.append(left[linked])
        rights.append(right[linked])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    ends, others = np.concatenate([left, right]), np.concatenate([right, left])
    links = np.bincount(ends, frame["copies"].to_numpy()[others], len(ids)).astype(np.int64)
    at = np.flatnonzero(links)
    nodes, roots = star_edges(ids, left, right)
    return pd.DataFrame(
        {
            "node": np.concatenate([ids[at], nodes]),
            "other": np.concatenate([ids[at], roots]),
            "links": np.concatenate([links[at], np.zeros(len(nodes), np.int64)]),
        }
    )


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors of the same label are linked when their cosine in double precision
    reaches ``THRESHOLD``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id that links lead to, and that vector is kept.
    Equal vectors are compared once for all their copies.  A vector links with nothing
    when it or its label is null, when it is zero, or when it holds a null or a
    non-finite component.  Vectors of different lengths do not link.  Rows that repeat a vec_id
    count as vectors of their own.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", "label")
    key = F.concat_ws(":", "label", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    compared = F.col("label").isNotNull() & usable(F.col("embedding"))
    keyed = rows.withColumn("vector_key", F.when(compared, key))
    members = saved(keyed.select("vec_id", "vector_key"), "members")
    classes = saved(
        keyed.filter("vector_key is not null").groupBy("vector_key").agg(
            F.min("vec_id").alias("class_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ),
        "vectors",
    )
    count = classes.count()
    share = min(1.0, 1.2 * SAMPLE_ROWS / max(count, 1))
    sample = classes.select("embedding").sample(share, seed=1).limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        sample = classes.select("embedding").limit(1).toPandas()
    codes = BinaryCodes(count, list(sample["embedding"]))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.assign(embedding=[np.asarray(v, float).tobytes() for v in frame["embedding"]])
            for part, vectors in of_one_length(frame):
                yield part.assign(keys=list(codes.keys(vectors)))

    indexed = saved(
        classes.drop("vector_key").mapInPandas(
            index, "class_id long, copies long, label long, embedding binary, keys array<long>"
        ),
        "codes",
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            for part, vectors in of_one_length(frame):
                yield compared_part(part, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    size = F.octet_length("embedding").alias("size")
    buckets = indexed.select("class_id", "label", size, F.posexplode("keys").alias("table", "key")).select(
        "class_id", "table", F.xxhash64("label", "size", "table", "key").alias("bucket")
    )
    dealt = deal_blocks(buckets, "bucket", "class_id", BLOCK_ROWS, indexed)
    links = saved(dealt.mapInPandas(compare, "node long, other long, links long"), "links")
    counts = links.groupBy(F.col("node").alias("class_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("node", "other")).toDF("class_id", "group_id")
    known = saved(
        classes.select("vector_key", "class_id", "copies")
        .join(counts, "class_id", "left")
        .join(groups, "class_id", "left")
        .filter("copies > 1 or links > 0"),
        "known",
    )
    component = F.coalesce("group_id", "class_id", "vec_id")
    return sized_join(members, known, "vector_key", "left").select(
        "vec_id",
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
