"""Reading tables from the relational database in parallel key slices, and writing changes back.

The inventory database is the system of record. A table is read as a set of
slices of its integer key, one query and one Spark partition per slice. The
database itself ranks the keys, so slices hold equally many rows however unevenly
the keys are spread. The first slice also takes rows whose key is NULL and the
last is open-ended, so every row is read exactly once. Column types are forced to
the declared ones with the `customSchema` option, so money arrives as
decimal(10,2), never as floating point.

Changes are written in parallel to staging tables and then applied by a few
statements in one transaction. The transaction also notes the run, so a run that
is started again writes nothing twice.

Credentials travel only in the connection properties the caller passes; they
are not put into URLs, outputs or log messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.schema import spec
from medledger.sources.inventory import publish, published_folder
from medledger.sources.tables import conform, read_table
from medledger.sources.versioned import VersionStore


def key_slices(column: str, lasts: Sequence[int]) -> list[str]:
    """SQL predicates cutting the values of `column` into ranges that end at `lasts`.

    The first predicate also takes NULL keys and everything below, and one more
    range takes everything above, so rows inserted after the borders were read
    are still read once.
    """
    lasts = sorted(set(lasts))
    if not lasts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    preds = [f"{column} <= {lasts[0]} OR {column} IS NULL"]
    preds += [f"{column} > {a} AND {column} <= {b}" for a, b in zip(lasts, lasts[1:])]
    return [*preds, f"{column} > {lasts[-1]}"]


class JdbcSource:
    """A table source backed by a JDBC connection; the caller supplies properties.

    `fetch_size` rows come with each round trip; some drivers fetch row by row or
    the whole result without it.
    """

    def __init__(self, url: str, properties: Mapping[str, str], fetch_size: int = 10_000):
        self.url = url
        self._properties = {"fetchsize": str(fetch_size), **properties}

    def __repr__(self) -> str:
        return "JdbcSource(<connection>)"

    def lasts(self, spark: SparkSession, table: str, key: str, slices: int) -> list[int]:
        """The last keys of all but the last of `slices` ranges with equally many rows."""
        ranked = f"(SELECT {key} AS k, NTILE({int(slices)}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL) ranked"
        rows = spark.read.jdbc(self.url, f"(SELECT MAX(k) AS last_key FROM {ranked} GROUP BY part) borders", properties=self._properties)
        return sorted(int(r[0]) for r in rows.collect())[:-1]

    def read(self, spark: SparkSession, table: str, slices: int, key: str | None = None) -> DataFrame:
        s = spec(table)
        key = key or s.key
        predicates = key_slices(key, self.lasts(spark, table, key, slices))
        return conform(spark.read.jdbc(self.url, table, predicates=predicates, properties=dict(self._properties, customSchema=s.ddl)), table)


class ParquetSource:
    """A folder of `<table>.parquet` datasets standing in for the database.

    It reads the same key slices as `JdbcSource`, each as a filtered scan whose
    predicate Parquet uses to skip row groups, so a slicing mistake shows up
    here just as it would against the database.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def lasts(self, spark: SparkSession, table: str, key: str, slices: int) -> list[int]:
        """The last keys of all but the last of `slices` ranges, from quantiles that are exact to a ten-thousandth of the rows."""
        keys = read_table(spark, self.folder, table).select(F.col(key).alias("k")).where("k is not null")
        n = keys.count()
        ranks = [i * n // slices for i in range(1, slices)]
        shares = [(r - 0.5) / n for r in ranks if r]
        found = keys.agg(F.percentile_approx("k", shares, max(10_000, 20 * slices))).first()[0] if shares else []
        return sorted(set(found or []))

    def read(self, spark: SparkSession, table: str, slices: int, key: str | None = None) -> DataFrame:
        key = key or spec(table).key
        base = read_table(spark, self.folder, table)
        parts = [base.where(p) for p in key_slices(key, self.lasts(spark, table, key, slices))]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return conform(out, table)


class JdbcTarget:
    """Applies changes to the database, each run once.

    Spark writes staging tables over JDBC; `connect` opens a Python database
    connection (PEP 249) for the statements that apply them.
    """

    def __init__(self, url: str, properties: Mapping[str, str], connect: Callable):
        self.url = url
        self._properties, self._connect = dict(properties), connect

    def __repr__(self) -> str:
        return "JdbcTarget(<connection>)"

    def apply(self, run: str, replaced: Mapping[str, DataFrame], appended: Mapping[str, DataFrame]) -> bool:
        """Brings the database to the state after a run; False if an earlier attempt has done so.

        `replaced` holds per table the rows that differ, with an `action` of INSERT,
        UPDATE or DELETE; `appended` holds new rows. A changed row is deleted and
        inserted again, so that a trigger on updates does not log it a second time.
        Use `replaced` only for tables that no other table refers to. All other
        rows stay untouched.
        """
        name = hashlib.sha256(run.encode()).hexdigest()[:24]
        connection = self._connect()
        try:
            cursor = connection.cursor()
            cursor.execute("CREATE TABLE IF NOT EXISTS medledger_runs (run VARCHAR(24) PRIMARY KEY)")
            cursor.execute(f"SELECT COUNT(*) FROM medledger_runs WHERE run = '{name}'")
            if cursor.fetchone()[0]:
                return False
            staged = {t: f"staged_{name}_{t}" for t in (*replaced, *appended)}
            for table, rows in (*replaced.items(), *appended.items()):
                rows.write.jdbc(self.url, staged[table], mode="overwrite", properties=self._properties)
            connection.commit()  # leaves the snapshot in which the staged rows are not there yet
            cursor.execute(f"INSERT INTO medledger_runs VALUES ('{name}')")  # fails if another attempt was faster
            for table in (*replaced, *appended):
                key, columns = spec(table).key, ", ".join(spec(table).columns)
                chosen = f"SELECT {columns} FROM {staged[table]}"
                if table in replaced:
                    cursor.execute(f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staged[table]} WHERE action <> 'INSERT')")
                    chosen += " WHERE action <> 'DELETE'"
                cursor.execute(f"INSERT INTO {table} ({columns}) {chosen}")
            connection.commit()
            for table in staged.values():
                cursor.execute(f"DROP TABLE {table}")
            return True
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class ParquetTarget:
    """Published inventory versions standing in for the database; each run becomes one."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.folder, self.store = folder, VersionStore(spark, root)

    def apply(self, run: str, replaced: Mapping[str, DataFrame], appended: Mapping[str, DataFrame]) -> bool:
        """As `JdbcTarget.apply`; afterwards `folder` is the inventory with the changes."""
        new = self.store.published(run) is None
        if new:
            tables = {}
            for table, rows in replaced.items():
                s = spec(table)
                gone = rows.where("action <> 'INSERT'").select(s.key)
                tables[table] = (read_table(self.store.spark, self.folder, table).join(gone, s.key, "left_anti")
                                 .unionByName(rows.where("action <> 'DELETE'").select(s.columns)))
            for table, rows in appended.items():
                tables[table] = read_table(self.store.spark, self.folder, table).unionByName(rows)
            publish(self.store, run, self.folder, tables, {})
        self.folder = published_folder(self.store, run)
        return new


def read_jdbc(spark: SparkSession, url: str, table: str, slices: int, properties: Mapping[str, str],
              key: str | None = None) -> DataFrame:
    """One inventory table read from the database in `slices` key slices, with declared types.

    `key` defaults to the table's generated primary key.
    """
    return JdbcSource(url, properties).read(spark, table, slices, key)
