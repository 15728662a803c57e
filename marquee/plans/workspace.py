"""Where jobs keep the tables they write for themselves.

Jobs that must write (segment exports, streaming checkpoints and state,
quarantine tables) put their files under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors.  Only a local
session without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set on local sessions that lack one)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables"
            )
        base = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in files under the shared checkpoint folder.

    Use it for a table that several later steps read.  The files survive the loss of an
    executor.  Spark removes them with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
