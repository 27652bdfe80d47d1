"""Loading tables with their declared schema.

A snapshot folder holds one Parquet dataset per table, named `<table>.parquet`.
Reading with the declared schema (never inference) keeps types stable whatever
the files hold, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from medledger.schema import TABLES, spec

#: In folders that a job published: where tables it left unchanged lie, and the last id given out in each table.
STATE, STATE_SCHEMA = "inventory_state", "table_name string, path string, last_id long"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def inventory_state(spark: SparkSession, folder: str) -> dict[str, Row]:
    """The state that a job published with its tables, by table name; empty for a plain snapshot folder."""
    try:
        return {r.table_name: r for r in spark.read.schema(STATE_SCHEMA).parquet(table_path(folder, STATE)).collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a snapshot or published folder, with the declared column order and types."""
    reader = spark.read.schema(spec(name).schema)
    try:
        return reader.parquet(table_path(folder, name))
    except AnalysisException as e:
        kept = inventory_state(spark, folder).get(name) if e.getCondition() == "PATH_NOT_FOUND" else None
        if kept is None or kept.path is None:
            raise
        return reader.parquet(kept.path)


def read_batch(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw input batch, with its declared schema."""
    return read_table(spark, folder, name)


def load_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """A mapping of table name to DataFrame for the inventory tables of a folder."""
    return {n: read_table(spark, folder, n) for n in (names or TABLES)}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Gives rows the declared column order and types of table `name`.

    Columns are matched by name; a column the input lacks is an error (use
    `fill_defaults` for omitted columns). Casts are the safe kind: a value that
    does not fit becomes NULL instead of failing the job, and the checks report it.
    """
    s = spec(name).schema
    missing = [f.name for f in s.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: input lacks columns {missing}")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in s.fields])
