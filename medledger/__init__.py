"""medledger: inventory and purchasing analytics on Apache Spark.

Reports on suppliers, prices, stock and customer spending, and applies large
batches of inserts, updates and deletes to related tables with integrity
checks, generated keys, cascading deletes and an audit trail. Every operation
is a function from DataFrames to DataFrames; writers publish whole versions.
"""

from medledger.schema import TABLES, BATCHES, TableSpec

__all__ = ["TABLES", "BATCHES", "TableSpec"]
