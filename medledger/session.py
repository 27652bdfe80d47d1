"""Where jobs keep intermediate and output folders.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`,
the same one `DataFrame.checkpoint()` uses, so their files survive the loss of
any executor. Only a local session without that setting (tests, a laptop) gets
a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="medledger-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path no earlier run has used, under the work root."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Writes `df` as a Parquet table under the shared work folder and reads it back.

    Used where one computed input feeds several outputs: they then read the
    stored rows instead of recomputing a long plan, and a lost executor costs
    no recomputation of what was stored. Unlike `checkpoint()`, the write
    computes the plan once, and the copy read back is columnar with file
    statistics for the planner.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
