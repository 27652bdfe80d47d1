"""Clustered layouts: files sorted by a column with disjoint value ranges.

Parquet keeps no index, but it stores each file's and row group's minimum and
maximum per column. Range-partitioning by the column and then the table's key
(Spark samples the data to choose balanced boundaries) and sorting inside each
partition gives files of similar size whose ranges meet at a boundary value at
most, so a filter on the column skips whole files and row groups. A frequent
value spreads over several files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 1_000_000


def write_clustered(df: DataFrame, path: str, column: str, files: int | None = None,
                    rows_per_file: int = ROWS_PER_FILE, key: str | None = None) -> None:
    """Writes `df` to a new folder `path`, laid out by `column` (NULLs first) and `key`, by default the first column."""
    if files is None:
        files = max(1, math.ceil(df.count() / rows_per_file))
    order = [F.col(c).asc_nulls_first() for c in dict.fromkeys([column, key or df.columns[0]])]
    (df.repartitionByRange(files, *order)
     .sortWithinPartitions(*order)
     .write.mode("errorifexists").parquet(path))


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file of a read-back table: file, rows, min and max of `column`.

    For checking a layout; ordering within a file is checked by the caller.
    """
    return (df.withColumn("file", F.input_file_name()).groupBy("file")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("lo"), F.max(column).alias("hi")))
