"""Shared pieces of the jobs: batch time, default parameters, output stores."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from medledger.operators.changes import high_water
from medledger.schema import TABLES
from medledger.session import work_root
from medledger.sources.inventory import last_ids
from medledger.sources.versioned import VersionStore


def batch_time(now=None) -> dt.datetime:
    """The run's timestamp, fixed once: `now` if given, else the current UTC second."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)


def store(spark: SparkSession, name: str, root: str | None = None) -> VersionStore:
    """The version store of one kind of output, under `root` or the work folder."""
    return VersionStore(spark, root or f"{work_root(spark)}/medledger/{name}")


def run_version(job: str, run_id: str | None = None) -> str:
    """The version name of one run: new unless the caller names the run.

    A caller that restarts a stopped run passes the same `run_id`, which then
    finds what the run has published. Two runs over one folder are two versions.
    """
    return f"{job}-{run_id or uuid.uuid4().hex}"


def ids_given_out(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """The last id given out in each table, for jobs that remove rows: these may have the largest ids."""
    known = last_ids(spark, folder)
    return {t: known.get(t) or high_water(df, TABLES[t].key) for t, df in tables.items()}
