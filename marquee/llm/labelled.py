"""Which labelled documents a classifier may learn from, and a bounded sample of them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

FOLDS = 5


def held_out() -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> pd.DataFrame:
    """(text, target) of up to ``rows_per_label`` documents of each target, evenly drawn.

    ``labels`` has doc_id and target, with rows from outside the held-out part.  The ids
    are drawn first, so only the drawn texts are moved.
    """
    counts = {r[0]: r[1] for r in labels.groupBy("target").count().collect()}
    shares = F.create_map(*[F.lit(x) for t, n in counts.items() for x in (t, rows_per_label / n)] or [F.lit(0), F.lit(0.0)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    drawn = saved(labels.filter(draw < shares[F.col("target")]).select("doc_id", "target"), "drawn")
    texts = docs.select("doc_id", "text").filter("text is not null")
    return texts.join(F.broadcast(drawn), "doc_id").orderBy("doc_id").select("text", "target").toPandas()
