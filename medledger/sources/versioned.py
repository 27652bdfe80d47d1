"""Versioned folders: publish a set of tables only once every table is written.

Spark writes of separate tables are not atomic together. A `VersionStore`
writes each attempt under a fresh folder, `<root>/<version>/<attempt>/<table>.parquet`,
and publishes it by writing a small manifest under `<root>/_published/<version>/<attempt>` last.
Readers resolve a version through the manifest, so they never see a partial
set. Nothing is overwritten: a rerun after a stop writes a new attempt, and an
abandoned attempt stays unpublished. Only `remove` deletes, and only what the same
process has written. The manifest records the
row count of every table as read back after writing.

All file work goes through Spark's own writers and readers, so the layout works
on any file system Spark can commit to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_MANIFEST = StructType([
    StructField("version", StringType()),
    StructField("attempt", StringType()),
    StructField("table_name", StringType()),
    StructField("record_count", LongType()),
    StructField("path", StringType()),
    StructField("note", StringType()),
])


class VersionStore:
    _written: set[str] = set()  # every table folder that this process wrote, through whatever store

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/_published"

    def manifest(self) -> DataFrame | None:
        """Every published table of every version, or None before the first publish."""
        return self._read_manifest(self.manifest_root)

    def _read_manifest(self, path: str) -> DataFrame | None:
        try:
            return (self.spark.read.schema(_MANIFEST).option("recursiveFileLookup", "true")
                    .parquet(path))
        except AnalysisException:
            return None

    def version_manifest(self, version: str) -> DataFrame | None:
        """The manifest rows of one version (every attempt that published it), or None.

        Reads that version's own folder only, so the lookup costs the same
        however many versions exist.
        """
        m = self._read_manifest(f"{self.manifest_root}/{version}")
        return None if m is None else m.where(F.col("version") == version)

    def published(self, version: str) -> dict[str, str] | None:
        """Table name to path for a published version, or None if it is not published.

        Reads only that version's manifest files, however many versions exist.
        """
        m = self.version_manifest(version)
        if m is None:
            return None
        rows = m.select("attempt", "table_name", "path").collect()
        if not rows:
            return None
        first = min(r.attempt for r in rows)
        return {r.table_name: r.path for r in rows if r.attempt == first}

    def read(self, version: str, table: str) -> DataFrame:
        paths = self.published(version)
        if not paths or table not in paths:
            raise KeyError(f"{table!r} is not published in version {version!r}")
        return self.spark.read.parquet(paths[table])

    def _read_back_counts(self, paths: Mapping[str, str]) -> dict[str, int]:
        """Row counts of the written tables as read back, all in one job."""
        parts = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
                 for t, p in paths.items()]
        if not parts:
            return {}
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return {r.t: int(r.n) for r in out.collect()}

    def write(self, version: str, tables: Mapping[str, DataFrame], note: str = "",
              known_unpublished: bool = False) -> dict[str, str]:
        """Writes all tables under a new attempt folder, then publishes them together.

        Returns table name to path. If the version was published before (a rerun
        after a completed run), nothing is written and the published paths are
        returned, so no change is applied twice. A caller that already knows the
        version is unpublished (a stream's single writer) passes
        `known_unpublished` to skip reading the manifest.
        """
        done = None if known_unpublished else self.published(version)
        if done is not None:
            return done
        attempt = uuid.uuid4().hex
        base = f"{self.root}/{version}/{attempt}"
        paths = {}
        for name, df in tables.items():
            path = f"{base}/{name}.parquet"
            df.write.mode("errorifexists").parquet(path)
            self._written.add(path)
            paths[name] = path
        counts = self._read_back_counts(paths)
        rows = [(version, attempt, n, counts[n], paths[n], note) for n in tables]
        (self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.manifest_root}/{version}/{attempt}"))
        return paths

    def _file_system(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._file_system(path)
        return fs.exists(p)

    def remove(self, paths: Iterable[str]) -> list[str]:
        """Deletes table folders that this process wrote; returns the others, for the storage's own clean-up."""
        others = []
        for path in paths:
            if path not in self._written:
                others.append(path)
                continue
            fs, p = self._file_system(path)
            fs.delete(p, True)
            self._written.remove(path)
        return others


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, version: str) -> dict[str, str]:
    """Persists `tables` as one published version under `root`; table name to path."""
    return VersionStore(spark, root).write(version, tables)
