import datetime as dt
from decimal import Decimal as D

import pytest
from conftest import data
from fixtures import EDGE_CHANGES, edge, frame, rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sequential_model import apply_one_by_one, money

from medledger.operators import changes as C
from medledger.sources import load_tables, read_batch

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _model_inputs(db, ch):
    meds = {r.medicine_id: (r.m_name, r.price, r.product_id) for r in db["medicines"].collect()}
    prods = {r.product_id for r in db["products"].collect()}
    chs = [tuple(r)[:6] for r in ch.collect()]
    return meds, prods, chs


def _check_against_model(db, ch, rows_per_bucket, log_start=0):
    r = C.apply_changes(db, ch, NOW, rows_per_bucket=rows_per_bucket)
    table = {x.medicine_id: (x.m_name, x.price, x.product_id) for x in r.medicines.collect()}
    log = sorted(tuple(x)[:6] for x in r.log_rows.collect())
    outcomes = {x.seq: (x.outcome, x.rule, x.medicine_id) for x in r.outcomes.collect()}
    m_table, m_log, m_outcomes = apply_one_by_one(*_model_inputs(db, ch), log_start)
    assert outcomes == m_outcomes
    assert table == m_table
    assert log == sorted(m_log)
    assert {x.action_time for x in r.log_rows.collect()} <= {NOW.replace(tzinfo=None)}
    return r


@pytest.mark.parametrize("folder,rows_per_bucket", [("sf0.001", 1 << 20), ("sf0.001", 7), ("odd", 13)])
def test_batch_equals_one_change_at_a_time(spark, folder, rows_per_bucket):
    db = load_tables(spark, data(folder), ["medicines", "products", "medicine_log"])
    ch = read_batch(spark, data(folder), "medicine_changes")
    log_start = db["medicine_log"].agg({"log_id": "max"}).first()[0] or 0
    _check_against_model(db, ch, rows_per_bucket, log_start)


def test_edge_batch(spark):
    db = edge(spark)
    ch = frame(spark, "medicine_changes", EDGE_CHANGES)
    r = C.apply_changes(db, ch, NOW)
    out = {x.seq: (x.outcome, x.rule, x.medicine_id) for x in r.outcomes.collect()}
    assert out == {
        1: ("applied", None, 1), 2: ("applied", None, 1), 3: ("rejected", "foreign_key", 1),
        4: ("applied", None, 6), 5: ("no_match", None, 6), 6: ("no_match", None, 7),
        7: ("applied", None, 7), 8: ("applied", None, 7), 9: ("rejected", "input_bounds", None),
        10: ("rejected", "decimal_range", None)}
    assert sorted(x.medicine_id for x in r.medicines.collect()) == [1, 2, 3, 4, 5, 7]
    assert rows(r.log_rows, "log_id", "medicine_id", "m_name", "price", "product_id") == [
        (1, 1, "m1", D("30.00"), 1), (2, 1, "m1b", D("31.00"), 1), (3, 7, "m7", D("1.01"), 2)]
    assert r.id_high_water == 7 and r.log_high_water == 3


def test_single_kind_batches_agree_with_the_mixed_engine(spark):
    folder = data("sf0.001")
    db = load_tables(spark, folder, ["medicines", "products", "medicine_log"])
    ch = read_batch(spark, folder, "medicine_changes")
    new_rows, rejected = C.insert_medicines(db, ch)
    r = C.apply_changes(db, C.only_op(ch, "INSERT"), NOW)
    assert rows(new_rows) == rows(r.medicines.join(db["medicines"], "medicine_id", "left_anti"))
    deleted = C.delete_medicines(db, ch)
    r = C.apply_changes(db, C.only_op(ch, "DELETE"), NOW)
    assert rows(deleted) == rows(r.medicines)
    upd = C.update_medicines(db, ch, NOW)
    assert upd.medicines.count() == db["medicines"].count()


def test_conform_rounds_half_up_and_nulls_what_does_not_fit(spark):
    ch = frame(spark, "medicine_changes", [
        (1, "INSERT", None, "a", 1.005, 1, None), (1, "INSERT", None, "a", 1.005, 1, None),
        (2, "INSERT", None, "b", -1.005, 1, None), (3, "INSERT", None, "c", float("nan"), 1, None),
        (4, "INSERT", None, "d", 99999999.995, 1, None), (5, "INSERT", None, "e", None, 1, None),
        (6, "update", 1, " x ", float("inf"), None, None)])
    got = {r.seq: r.price for r in C.conform_changes(ch).collect()}
    assert got == {1: D("1.01"), 2: D("-1.01"), 3: None, 4: None, 5: None, 6: None}
    assert [r.op for r in C.conform_changes(ch).where("seq = 6").collect()] == ["update"]


def test_price_history(spark):
    db = edge(spark)
    r = C.apply_changes(db, frame(spark, "medicine_changes", EDGE_CHANGES), NOW)
    after = dict(db, medicines=r.medicines, medicine_log=r.log_rows)
    hist = rows(C.medicine_price_history(after, rows_per_bucket=2),
                "medicine_id", "version", "m_name", "price", "replaced_at")
    t = NOW.replace(tzinfo=None)
    assert [h for h in hist if h[0] == 1] == [(1, 1, "m1", D("30.00"), t), (1, 2, "m1b", D("31.00"), t),
                                             (1, 3, "m1b", D("31.00"), None)]
    assert [h for h in hist if h[0] == 7] == [(7, 1, "m7", D("1.01"), t), (7, 2, "m7", D("2.00"), None)]
    assert [h for h in hist if h[0] == 6] == []


_op = st.sampled_from(["INSERT", "UPDATE", "DELETE", "UPDATE", "update", None])
_change = st.tuples(_op, st.one_of(st.none(), st.integers(-1, 9)), st.sampled_from([None, "n", "x" * 101]),
                    st.one_of(st.none(), st.sampled_from([0.0, 1.005, -0.5, 2.5, float("nan"), 1e9])),
                    st.one_of(st.none(), st.integers(0, 4)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_change, max_size=25))
def test_random_batches_match_the_model(spark, changes):
    db = {
        "medicines": frame(spark, "medicines", [(1, "a", D("1.00"), 1), (2, "b", D("2.00"), None),
                                                (4, "c", D("3.00"), 3)]),
        "products": frame(spark, "products", [(1, "p", None, 1, None), (2, "q", None, 1, None),
                                              (3, "r", None, 1, None)]),
        "medicine_log": frame(spark, "medicine_log", []),
    }
    batch = [(i * 3 + 1, *c, None) for i, c in enumerate(changes)]
    _check_against_model(db, frame(spark, "medicine_changes", batch), rows_per_bucket=4)
    assert money(1.005) == D("1.01")


def test_results_do_not_depend_on_partitioning(spark):
    folder = data("sf0.001")
    db = load_tables(spark, folder, ["medicines", "products", "medicine_log"])
    ch = read_batch(spark, folder, "medicine_changes")
    a = C.apply_changes(db, ch.repartition(1), NOW, rows_per_bucket=50)
    b = C.apply_changes({k: v.repartition(7) for k, v in db.items()},
                        ch.repartition(5, "m_name").sortWithinPartitions("price"), NOW, rows_per_bucket=50)
    assert rows(a.outcomes) == rows(b.outcomes)
    assert rows(a.medicines) == rows(b.medicines)
    assert rows(a.log_rows) == rows(b.log_rows)
