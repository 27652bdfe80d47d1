"""The JDBC source, with Spark's JDBC reader replaced by a stand-in that
serves the test tables, since no database runs here."""

import contextlib
import io
import re

import pytest
from conftest import data
from fixtures import rows
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from medledger.schema import TABLES
from medledger.sources.jdbc import JdbcSource, JdbcTarget, read_jdbc
from medledger.sources.tables import read_table

# made-up connection details for the test
URL = "jdbc:mysql://inventory.example:3306/inventory"
PROPS = {"user": "reporter", "password": "not-a-real-secret", "driver": "com.mysql.cj.jdbc.Driver"}


def _stand_in(spark, calls):
    meds = read_table(spark, data("odd"), "medicines")

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             predicates=None, properties=None):
        calls.append({"url": url, "table": table, "predicates": predicates, "properties": dict(properties or {})})
        if "NTILE" in table:  # the database ranks the keys
            ids, n = sorted(r[0] for r in meds.select("medicine_id").collect()), int(re.search(r"NTILE\((\d+)\)", table)[1])
            return spark.createDataFrame([(ids[(i + 1) * len(ids) // n - 1],) for i in range(n)], "last_key int")
        parts = [meds.where(p) for p in predicates]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # a database hands back its own types; the source must restore the declared ones
        return out.withColumn("medicine_id", F.col("medicine_id").cast("int"))
    return meds, jdbc


def test_jdbc_reads_each_row_once_in_slices_with_declared_types(spark, monkeypatch):
    calls = []
    meds, fake = _stand_in(spark, calls)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake)
    for slices in (1, 4, 9):
        calls.clear()
        got = JdbcSource(URL, PROPS).read(spark, "medicines", slices)
        assert got.schema == TABLES["medicines"].schema
        assert rows(got) == rows(meds)
        read = calls[-1]
        assert len(read["predicates"]) <= slices
        assert read["properties"]["customSchema"] == TABLES["medicines"].ddl
        assert all("not-a-real-secret" not in c["url"] for c in calls)
    assert rows(read_jdbc(spark, URL, "medicines", 3, PROPS, key="medicine_id")) == rows(meds)


def test_credentials_stay_out_of_repr_and_plans(spark, monkeypatch):
    calls = []
    _, fake = _stand_in(spark, calls)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake)
    src = JdbcSource(URL, PROPS)
    assert "not-a-real-secret" not in repr(src)
    df = src.read(spark, "medicines", 2)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    assert "not-a-real-secret" not in buf.getvalue()


class Connection:
    """Records the statements of a database connection; `runs` are those the database already knows."""

    def __init__(self, runs=0, fails=None):
        self.log, self.runs, self.fails = [], runs, fails

    def cursor(self):
        return self

    def execute(self, statement):
        self.log.append(" ".join(statement.split()))
        if self.fails and self.fails in statement:
            raise RuntimeError("lost connection")

    def fetchone(self):
        return (self.runs,)

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")

    def close(self):
        self.log.append("close")


def test_changes_reach_the_database_in_one_transaction(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None: staged.append((table, mode)))
    changed = spark.createDataFrame([(1, "UPDATE", "a", None, None)], "medicine_id long, action string, m_name string, price decimal(10,2), product_id long")
    log = spark.createDataFrame([], TABLES["medicine_log"].schema)
    first = Connection()
    assert JdbcTarget(URL, PROPS, lambda: first).apply("monday", {"medicines": changed}, {"medicine_log": log})
    (a, mode), (b, _) = staged
    assert mode == "overwrite" and a.endswith("_medicines") and b.endswith("_medicine_log")
    start = first.log.index("commit")
    assert [x.split(" (")[0] for x in first.log[start + 1:start + 6]] == [
        first.log[start + 1].split(" (")[0], "DELETE FROM medicines WHERE medicine_id IN", "INSERT INTO medicines", "INSERT INTO medicine_log", "commit"]
    assert first.log[start + 1].startswith("INSERT INTO medledger_runs") and first.log[-3:] == [f"DROP TABLE {a}", f"DROP TABLE {b}", "close"]

    staged.clear()
    again = Connection(runs=1)
    assert not JdbcTarget(URL, PROPS, lambda: again).apply("monday", {"medicines": changed}, {"medicine_log": log})
    assert not staged and "commit" not in again.log

    broken = Connection(fails="INSERT INTO medicines ")
    with pytest.raises(RuntimeError):
        JdbcTarget(URL, PROPS, lambda: broken).apply("monday", {"medicines": changed}, {})
    assert broken.log[-2:] == ["rollback", "close"] and broken.log.count("commit") == 1
