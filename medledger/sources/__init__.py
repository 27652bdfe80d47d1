"""Reading and writing inventory tables: Parquet snapshots, JDBC, versioned folders."""

from medledger.sources.tables import conform, load_tables, read_table, read_batch
from medledger.sources.versioned import VersionStore

__all__ = ["conform", "load_tables", "read_table", "read_batch", "VersionStore"]
