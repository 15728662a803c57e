"""Fuzzy matching of feed venues to catalog theaters, as distributed table operators.

Feed venues are paired with every catalog row of the same block and segment
(an equi-join on the block key), each pair is scored by token overlap, and
each venue keeps its best catalog row per segment when that score passes the
threshold.  The catalog side is small and bounded, so the pair join
broadcasts it after counting; otherwise the join is salted so that a crowded
block does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.names import (
    DEFAULT_THRESHOLD,
    is_accepted,
    name_tokens,
    overlap_score,
    shared_tokens,
)
from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_join

PAIR_COLUMNS = [
    "feed",
    "name",
    "city",
    "state",
    "block",
    "segment",
    "line_no",
    "rank",
    "catalog_name",
]
VENUE_SEGMENT_KEY = ["feed", "name", "city", "state", "segment"]


def _catalog_side(tiers: DataFrame, with_tokens: bool) -> DataFrame:
    side = tiers.where(F.col("block").isNotNull()).select(
        "block", "segment", "line_no", "rank", F.col("name").alias("catalog_name")
    )
    return side.withColumn("_rt", name_tokens("catalog_name")) if with_tokens else side


def _venue_side(venues: DataFrame, with_tokens: bool) -> DataFrame:
    side = venues.where(F.col("block").isNotNull()).select("feed", "name", "city", "state", "block")
    return side.withColumn("_lt", name_tokens("name")) if with_tokens else side


def candidate_pairs(
    venues: DataFrame,
    tiers: DataFrame,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every feed venue paired with every catalog row of its block, per segment.

    A duplicated catalog line gives two rows (told apart by ``line_no``); a
    block missing on either side gives nothing.  Columns: feed, name, city,
    state, block, segment, line_no, rank, catalog_name.
    """
    pairs = bounded_join(
        _venue_side(venues, False),
        _catalog_side(tiers, False),
        ["block"],
        max_broadcast_rows=max_broadcast_rows,
        salt_by=["feed", "name", "city", "state"],
    )
    return pairs.select(*PAIR_COLUMNS)


def name_scores(
    venues: DataFrame,
    tiers: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Candidate pairs with their token-overlap score.

    Tokens are computed once per venue and once per catalog row, before the
    pair join, so the per-pair work is only the bag intersection.  Columns:
    the candidate pair columns plus shared, a, b, score and accepted.
    """
    pairs = bounded_join(
        _venue_side(venues, True),
        _catalog_side(tiers, True),
        ["block"],
        max_broadcast_rows=max_broadcast_rows,
        salt_by=["feed", "name", "city", "state"],
    )
    scored = pairs.select(
        *PAIR_COLUMNS,
        shared_tokens("_lt", "_rt").cast("int").alias("shared"),
        F.size("_lt").cast("int").alias("a"),
        F.size("_rt").cast("int").alias("b"),
    ).withColumn("score", overlap_score("shared", "a", "b"))
    return scored.withColumn("accepted", is_accepted("score", threshold))


def _best_struct() -> F.Column:
    # Smallest struct = greatest score, then lowest rank (nulls last),
    # then smallest catalog name, then smallest line number.
    return F.min(
        F.struct(
            (-F.col("score")).alias("neg_score"),
            F.col("rank").isNull().alias("unranked"),
            F.col("rank").alias("rank"),
            F.col("catalog_name").alias("catalog_name"),
            F.col("line_no").alias("line_no"),
            F.col("block").alias("block"),
        )
    )


def top_candidates(scores: DataFrame) -> DataFrame:
    """Per (feed, venue, segment) the best-scoring catalog row, whatever its score.

    Ties go to the lowest rank (null last), then the smallest catalog name,
    then the smallest line number.  Rows with a null score are ignored.  The
    arg-max is a plain aggregate, so it combines map-side before shuffling.
    Columns: feed, name, city, state, segment, line_no, rank, catalog_name,
    score, block.
    """
    return (
        scores.where(F.col("score").isNotNull())
        .groupBy(*VENUE_SEGMENT_KEY)
        .agg(_best_struct().alias("_b"))
        .select(
            *VENUE_SEGMENT_KEY,
            F.col("_b.line_no").alias("line_no"),
            F.col("_b.rank").alias("rank"),
            F.col("_b.catalog_name").alias("catalog_name"),
            (-F.col("_b.neg_score")).alias("score"),
            F.col("_b.block").alias("block"),
        )
    )


def best_matches(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per (feed, venue, segment) the best catalog row, when its score passes the threshold.

    Filtering before the arg-max gives the same rows as filtering after it
    (the best row of the passing rows is the overall best when it passes) and
    shrinks the aggregation.  Columns as :func:`top_candidates`.
    """
    return top_candidates(scores.where(is_accepted("score", threshold)))


def accepted_names(best: DataFrame) -> DataFrame:
    """The feed spellings accepted per feed and segment, with their number of locations.

    Columns: feed, segment, name, venues (distinct (city, state) of the name).
    """
    return best.groupBy("feed", "segment", "name").agg(
        F.count_distinct("city", "state").alias("venues")
    )


def tied_best_matches(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Venues whose accepted best score is reached by several different catalog names.

    Columns: feed, name, city, state, segment, top_score, names (sorted).
    """
    by_score = (
        scores.where(is_accepted("score", threshold))
        .groupBy(*VENUE_SEGMENT_KEY, "score")
        .agg(F.array_sort(F.collect_set("catalog_name")).alias("names"))
    )
    return (
        by_score.groupBy(*VENUE_SEGMENT_KEY)
        .agg(F.max(F.struct("score", "names")).alias("top"))
        .where(F.size("top.names") >= 2)
        .select(*VENUE_SEGMENT_KEY, F.col("top.score").alias("top_score"), F.col("top.names").alias("names"))
    )
