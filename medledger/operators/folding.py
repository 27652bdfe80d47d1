"""Binary labels for case- and accent-insensitive joins.

Spark joins collated strings directly, which is enough where only a match
counts. Reports also need one spelling to show for each group. For them, every distinct exact spelling on either side gets a label: the
smallest spelling (in code-point order) among the spellings equal to it
under the collation. Only the distinct spellings, a small set, go through
the collated step; the joins themselves are then plain binary equi-joins,
which Spark broadcasts when a side is measured small and otherwise shuffles
with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions import fold


def spelling_labels(*columns: DataFrame, name: str = "username", label: str = "_label") -> DataFrame:
    """One row per distinct non-NULL spelling found in any of the one-column
    DataFrames `columns` (each holding column `name`): `name` and `label`."""
    spellings = None
    for c in columns:
        s = c.select(name).where(F.col(name).isNotNull())
        spellings = s if spellings is None else spellings.unionByName(s)
    spellings = spellings.distinct()
    group = Window.partitionBy(fold(name))
    return spellings.withColumn(label, F.min(name).over(group))


def with_label(df: DataFrame, labels: DataFrame, name: str = "username", label: str = "_label") -> DataFrame:
    """`df` with the label of its `name` column; NULL names get a NULL label."""
    return df.join(labels, name, "left")
