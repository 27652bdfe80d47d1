import os

from conftest import data
from fixtures import rows
from hypothesis import given, settings
from hypothesis import strategies as st

from medledger.plans import table_jobs
from medledger.schema import TABLES
from medledger.sources import load_tables
from medledger.sources.jdbc import key_slices
from medledger.sources.layout import file_ranges, write_clustered
from medledger.sources.versioned import VersionStore


def test_version_is_visible_only_once_published_and_reruns_reuse_it(spark, out):
    s = VersionStore(spark, out)
    db = load_tables(spark, data("sf0.001"), ["medicines", "admins"])
    assert s.published("v1") is None
    paths = s.write("v1", db)
    assert set(paths) == {"medicines", "admins"}
    assert s.write("v1", db) == paths  # a rerun of a finished run writes nothing
    assert rows(s.read("v1", "medicines")) == rows(db["medicines"])
    # an abandoned attempt (tables written, no manifest) is never visible
    spark.range(3).write.parquet(os.path.join(out, "v2", "partial", "medicines"))
    assert s.published("v2") is None


def test_write_tables_round_trip(spark):
    counts = {r.table_name: r.record_count for r in table_jobs.write_tables(spark, data("odd")).collect()}
    db = load_tables(spark, data("odd"))
    assert counts == {n: df.count() for n, df in db.items()}


def test_snapshot_and_sliced_reads_keep_every_row_once(spark):
    folder = data("odd")
    db = load_tables(spark, folder)
    for slices in (1, 3, 8):
        got = table_jobs.read_medicines_from_database(spark, folder, slices=slices)
        assert got.schema == TABLES["medicines"].schema
        assert rows(got) == rows(db["medicines"])
    counts = {r.table_name: r.record_count for r in table_jobs.snapshot_from_database(spark, folder, slices=3).collect()}
    assert counts == {n: df.count() for n, df in db.items()}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-50, 250), max_size=40), st.lists(st.one_of(st.none(), st.integers(-100, 300)), max_size=60))
def test_key_slices_cover_every_value_once(lasts, keys):
    import duckdb
    preds = key_slices("k", lasts)
    con = duckdb.connect()
    con.execute("CREATE TABLE t(k BIGINT)")
    if keys:
        con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    hits = sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchall()[0][0] for p in preds)
    assert hits == len(keys)
    assert len(preds) <= len(lasts) + 1


def test_clustered_layout_is_sorted_and_disjoint(spark, out):
    for table, column in [("medicines", "price"), ("products", "category"), ("drug_suppliers", "s_name")]:
        src = load_tables(spark, data("sf0.01"), [table])[table]
        path = os.path.join(out, table)
        write_clustered(src, path, column, files=4)
        back = spark.read.parquet(path)
        assert back.schema == src.schema
        assert rows(back) == rows(src)
        ranges = sorted(((r.lo, r.hi) for r in file_ranges(back, column).collect() if r.lo is not None),
                        key=lambda x: x[0])
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            assert hi <= lo
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                vals = [r[0] for r in spark.read.parquet(os.path.join(path, f)).select(column).collect()]
                non_null = [v for v in vals if v is not None]
                assert vals == [None] * (len(vals) - len(non_null)) + non_null
                assert non_null == sorted(non_null, key=lambda v: v.encode() if isinstance(v, str) else v)


def test_register_views_answer_sql(spark):
    got = {r.name: r.record_count for r in table_jobs.register_views(spark, data("sf0.001")).collect()}
    assert got["medicines"] == load_tables(spark, data("sf0.001"), ["medicines"])["medicines"].count()
    assert spark.sql("SELECT count(*) FROM premium_suppliers").first()[0] == got["premium_suppliers"]
    assert len(got) == 13


def test_refresh_reports_publishes_seven(spark):
    got = {r.report: r.record_count for r in table_jobs.refresh_reports(spark, data("sf0.001")).collect()}
    assert set(got) == {"supplier_summary", "premium_suppliers", "category_avg_price", "low_stock_products",
                        "customer_sales", "medicine_stock_value", "table_row_counts"}
    assert got["table_row_counts"] == 5
