"""The medicines table as a change stream leaves it, batch by batch.

A batch publishes only the medicines it changed. The table after a batch is the
last complete table with the changes since then laid over it. `fold` writes that
out as a new complete table, from which readers and the stream go on; the
folders it replaces can then be removed unless a reader still needs them.

`fold` and `remove_unused` run between two batches: in the stream's own batch
function, or while the stream is stopped.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.changes import MEDICINE_COLUMNS, VALUES
from medledger.schema import TABLES
from medledger.streaming.ledger import BatchLedger

CHANGED = "medicine_id BIGINT, action STRING, m_name STRING, price DECIMAL(10,2), product_id BIGINT"


def _folded(batch_id: int) -> str:
    return f"folded-{int(batch_id):012d}"


class MedicineVersions:
    """The versions of one stream; `initial` is the table before its first batch."""

    def __init__(self, spark: SparkSession, out_root: str, initial: DataFrame):
        self.spark, self.ledger = spark, BatchLedger(spark, out_root)
        self.initial = initial.select(MEDICINE_COLUMNS)

    def layers(self, batch_id: int | None) -> dict:
        """`base`, the last complete table (None: the initial one), `parts`, the changes since, and `older`, folders that both replaced."""
        if batch_id is None or batch_id < 0:
            return {"base": None, "parts": [], "older": []}
        folded = self.ledger.entry(_folded(batch_id))
        if folded:
            return {"base": folded["paths"]["medicines"], "parts": [], "older": folded["state"]["older"]}
        return self._published(batch_id)

    def _published(self, batch_id: int) -> dict:
        """The layers as the batch itself published them: those it found, and its own changes."""
        batch = self.ledger.read(batch_id)
        before = batch["state"]["layers"]
        return {**before, "parts": [*before["parts"], batch["paths"]["medicines_changed"]]}

    def table(self, layers: dict) -> DataFrame:
        """The complete table of a base and the changes since."""
        base = self.spark.read.schema(TABLES["medicines"].schema).parquet(layers["base"]) if layers["base"] else self.initial
        parts = [self.spark.read.schema(CHANGED).parquet(p).withColumn("n", F.lit(n)) for n, p in enumerate(layers["parts"])]
        if not parts:
            return base
        changes = parts[0]
        for part in parts[1:]:
            changes = changes.unionByName(part)
        last = changes.groupBy("medicine_id").agg(F.max_by(F.struct("action", *VALUES), "n").alias("last"))
        return (base.join(last, "medicine_id", "left_anti")
                .unionByName(last.where("last.action <> 'DELETE'").select("medicine_id", *[f"last.{v}" for v in VALUES])))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The table after a batch, by default the last one; an error if that version was removed."""
        batch_id = self.ledger.latest() if batch_id is None else batch_id
        try:
            return self.table(self.layers(batch_id))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            raise KeyError(f"the medicines after batch {batch_id} were removed") from e

    def fold(self, batch_id: int | None = None) -> None:
        """Writes the table after the last batch in full. It counts only once it is complete."""
        batch_id = self.ledger.latest() if batch_id is None else batch_id
        layers = self.layers(batch_id)
        if layers["parts"]:
            older = [p for p in (*layers["older"], layers["base"], *layers["parts"]) if p and self.ledger.store.exists(p)]
            self.ledger.store.write(_folded(batch_id), {"medicines": self.table(layers)}, json.dumps({"older": older}))

    def remove_unused(self, in_use: Iterable[int] = ()) -> list[str]:
        """Removes the tables that neither the current version needs nor those of the batches `in_use`.

        Folders that another process wrote are not deleted but returned, for the
        storage's own clean-up.
        """
        current = self.layers(self.ledger.latest())
        needed = {current["base"], *current["parts"]}
        for batch_id in in_use:
            for layers in (self.layers(batch_id), self._published(batch_id)):
                needed |= {layers["base"], *layers["parts"]}
        return self.ledger.store.remove(p for p in current["older"] if p not in needed)
