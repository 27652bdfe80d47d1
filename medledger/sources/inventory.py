"""Inventories published by one job for the next to start from.

A job writes only the tables it changed. Beside them, the small table
`inventory_state` names where each other table lies and the last id given out in
every table. The folder of a published version can then be passed to any job in
place of a snapshot folder, and ids of deleted rows are never given out again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from medledger.schema import TABLES
from medledger.sources.tables import STATE, STATE_SCHEMA, inventory_state, table_path
from medledger.sources.versioned import VersionStore


def last_ids(spark: SparkSession, folder: str) -> dict[str, int]:
    """The last id given out per table, for tables where earlier jobs recorded it."""
    return {t: r.last_id for t, r in inventory_state(spark, folder).items() if r.last_id is not None}


def publish(store: VersionStore, version: str, folder: str, tables: Mapping[str, DataFrame], ids: Mapping[str, int]) -> dict[str, str]:
    """Publishes `tables` as the inventory that follows the one in `folder`; table name to path.

    `ids` holds the last id given out in each changed table. `tables` may
    include others, such as outcomes, that belong to the version.
    """
    before = inventory_state(store.spark, folder)
    rows = []
    for t in TABLES:
        old = before.get(t)
        path = None if t in tables else (old and old.path) or table_path(folder, t)
        rows.append((t, path, ids.get(t, old and old.last_id)))
    state = store.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
    return store.write(version, {**tables, STATE: state})


def published_folder(store: VersionStore, version: str) -> str | None:
    """The folder of a published version, to be passed to the next job; None if it is not published."""
    paths = store.published(version)
    return paths and paths[STATE].rsplit("/", 1)[0]
