"""Similarity join of documents by the Jaccard index of their word n-grams.

Documents with the same n-grams form a class, and one row stands for each class.
Classes that agree on a band of MinHash values are compared value by value: a pair is
dropped as soon as the posterior probability that it reaches the threshold falls below
a tolerance.  The pairs that stay gather documents into small neighbourhoods, within
which the n-gram sets themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.links import (
    connected_components,
    deal_blocks,
    pairs_at_distance,
    star_edges,
    whole_groups,
)
from marquee.llm.tables import read_table, saved, sized_join

NGRAM_WORDS = 5
THRESHOLD = 0.8
# MinHash values: bands of four find a pair at the threshold with probability 0.99997.
BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
# A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4
STEP = 16
SIGNATURE_BLOCK = 1024
TEXT_BLOCK = 128
CACHED_WORDS = 100_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, VALUES, dtype=np.uint32)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def ngram_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, in lower case.

    Words are parted by white space.  A text of fewer words is one n-gram; a text without
    words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(NGRAM_WORDS, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xFF51AFD7ED558CCD))


def minhash(ngrams: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of a set of n-gram hashes."""
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    low = np.full(VALUES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 4096):
        part = short[start : start + 4096]
        np.minimum(low, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(1), out=low)
    return low


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After each number of compared values, how many must be equal for a pair to stay.

    With a uniform prior, m equal values of n leave a Beta(m+1, n-m+1) posterior, whose
    tail above the threshold is a binomial sum.
    """
    least = {}
    for n in range(STEP, VALUES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def likely_pairs(
    values: np.ndarray, band: np.ndarray, left: np.ndarray, right: np.ndarray, least: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Of the index pairs met in a band, those first met there that may reach the threshold."""
    equal = np.zeros(len(left), np.int64)
    for n, needed in least.items():
        equal += (values[left, n - STEP : n] == values[right, n - STEP : n]).sum(1)
        stay = equal >= needed
        left, right, equal = left[stay], right[stay], equal[stay]
    same = (values[left] == values[right]).reshape(-1, BANDS, BAND_VALUES).all(2)
    first = same.argmax(1) == band[left]
    return left[first], right[first]


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, ngrams, ngram_key, minhash) of every document; the key is null without words."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ngrams = ngram_hashes(text)
                key = xxhash.xxh3_128_hexdigest(ngrams.tobytes()) if len(ngrams) else None
                rows.append((doc_id, len(ngrams), key, minhash(ngrams).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "ngrams", "ngram_key", "minhash"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    return rows.mapInPandas(sign, "doc_id long, ngrams int, ngram_key string, minhash binary")


def text_classes(signed: DataFrame) -> DataFrame:
    """One row per set of n-grams: its smallest doc_id stands for its ``copies`` documents."""
    return signed.filter("ngrams > 0").groupBy("ngram_key").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("minhash").alias("minhash")
    )


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """(class_id, hood): classes that may be similar, directly or over others, share a hood."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("minhash", i * BAND_VALUES * 4 + 1, F.lit(BAND_VALUES * 4))),
    )
    rows = classes.select("class_id", F.posexplode(bands).alias("band", "bucket"))
    least = least_matches()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            values = np.frombuffer(b"".join(frame["minhash"]), np.uint32).reshape(-1, VALUES)
            band = frame["band"].to_numpy()
            found = [likely_pairs(values, band, a, b, least) for a, b in pairs_at_distance(frame)]
            if found:
                left, right = (np.concatenate(side) for side in zip(*found, strict=True))
                nodes, roots = star_edges(frame["class_id"].to_numpy(), left, right)
                yield pd.DataFrame({"node": nodes, "other": roots})

    dealt = deal_blocks(rows, "bucket", "class_id", SIGNATURE_BLOCK, classes.select("class_id", "minhash"))
    hoods = connected_components(dealt.mapInPandas(compare, "node long, other long"))
    return hoods.union(hoods.select("component", "component").distinct()).toDF("class_id", "hood")


def _verified(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a group's rows whose n-gram sets reach the threshold."""
    sets = [ngram_hashes(text) for text in group["text"]]
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    place = np.unique(np.concatenate(sets), return_inverse=True)[1]
    block, same = group["block"].to_numpy(), group["same"].to_numpy()
    present = np.zeros(place.max() + 1, np.int32)
    left, right = [], []
    for i in range(len(sets) - 1):
        own = place[starts[i] : starts[i + 1]]
        present[own] = 1
        shared = np.add.reduceat(present[place[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
        present[own] = 0
        similar = shared >= THRESHOLD * (sizes[i] + sizes[i + 1 :] - shared) - 1e-9
        partners = i + 1 + np.flatnonzero(similar & (same[i] | (block[i + 1 :] != block[i])))
        left.append(np.full(len(partners), i))
        right.append(partners)
    return np.concatenate(left), np.concatenate(right)


def verified_links(docs: DataFrame, hoods: DataFrame) -> DataFrame:
    """(node, other, linked_classes, linked_documents) of classes with similar ones.

    ``node`` and ``other`` are edges that connect what is linked; the counts, summed over
    a node's rows, cover every link.
    """

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            for _, group in frame.groupby("task_key", sort=False):
                left, right = _verified(group)
                ids, copies = group["class_id"].to_numpy(), group["copies"].to_numpy()
                ends, others = np.concatenate([left, right]), np.concatenate([right, left])
                classes = np.bincount(ends, minlength=len(ids))
                documents = np.bincount(ends, copies[others], minlength=len(ids)).astype(np.int64)
                root_of = dict(zip(*star_edges(ids, left, right), strict=True))
                root = np.array([root_of.get(x, x) for x in ids], np.int64)
                linked = classes > 0
                yield pd.DataFrame(
                    {"node": ids, "other": root, "linked_classes": classes, "linked_documents": documents}
                )[linked]

    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), "text")
    dealt = deal_blocks(hoods, "hood", "class_id", TEXT_BLOCK, texts)
    return dealt.mapInPandas(
        verify, "node long, other long, linked_classes long, linked_documents long"
    )


def _near_duplicates(docs: DataFrame) -> DataFrame:
    """As :func:`near_duplicates`, for documents whose doc_ids are all different."""
    signed = saved(signatures(docs), "signatures")
    classes = saved(text_classes(signed), "classes")
    copies = classes.select("class_id", "copies")
    hoods = saved(neighbourhoods(classes).join(copies, "class_id"), "hoods")
    links = saved(verified_links(docs, hoods), "links")
    counts = links.groupBy(F.col("node").alias("class_id")).agg(
        F.sum("linked_classes").alias("linked_classes"), F.sum("linked_documents").alias("linked_documents")
    )
    groups = connected_components(links.select("node", "other")).toDF("class_id", "group_id")
    known = saved(
        classes.drop("minhash")
        .join(counts, "class_id", "left")
        .join(groups, "class_id", "left")
        .filter("copies > 1 or linked_classes > 0"),
        "known",
    )
    group_id = F.coalesce("group_id", "class_id", "doc_id")
    return sized_join(signed.select("doc_id", "ngram_key"), known, "ngram_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked_documents", F.lit(0))).alias("n_links"),
        F.coalesce("linked_classes", F.lit(0)).alias("linked_classes"),
        group_id.alias("group_id"),
        (group_id == F.col("doc_id")).alias("kept"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the documents that are similar to it, counted and grouped.

    Columns: doc_id; class_id, the smallest doc_id with the same n-grams; n_links, the
    other documents whose similarity reaches ``THRESHOLD``; linked_classes, how many other
    classes these make up; group_id, the smallest doc_id that links lead to; kept, true for
    the one document of each group that stays.  Documents with no words (null or blank
    texts) link with nothing and stay.  Rows are told apart even if
    their doc_id is null or repeated: each counts as a document, ``class_id`` and ``group_id``
    are the smallest doc_ids there (null if there are none), and one row of each group is kept.
    An empty table gives no rows.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return _near_duplicates(docs)
    # Numbers in order of doc_id stand for the rows.
    ordered = docs.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_last())
    numbered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered")
    found = saved(_near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text")), "found")
    for column in ("doc_id", "class_id", "group_id"):
        names = numbered.select(F.col("row").alias(column), F.col("doc_id").cast("long").alias("_name"))
        named = sized_join(found, names, column).withColumn(column, F.col("_name"))
        found = named.select("doc_id", "class_id", "n_links", "linked_classes", "group_id", "kept")
    return found


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
