"""Steps that the corpus jobs share: reading tables, cutting lineage, joins by size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.workspace import run_dir

# A side of narrow rows (ids, keys, counts) is broadcast up to this many rows.
MAX_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = f"{run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_join(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a saved table of narrow rows, broadcast only while it is small.

    Beyond the bound it is a shuffle join, whose hot keys Spark splits at run time.
    """
    if small.count() <= MAX_BROADCAST_ROWS:
        small = F.broadcast(small)
    return large.join(small, on, how)
