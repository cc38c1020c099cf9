"""Operators against brute-force versions on small built rows, including NULLs, ties and hot keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.keys import dense_keys
from sluice.operators.merge import merge_insert, merge_update
from sluice.operators.mutations import (delete_where, duplicate_keys, first_failed_rule,
                                        insert_rows, max_length_rule, not_null_rule, update_chain)
from sluice.operators.range_join import range_join
from sluice.operators.table_store import StoredTable
from sluice.plans.gamer_analytics import approx_distinct_by_group, first_arrivals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# ------------------------------------------------------------------ range join

def _naive_range(points, ranges):
    out = []
    for pid, p in points:
        for rid, lo, hi in ranges:
            if p is not None and lo is not None and hi is not None and lo <= p <= hi:
                out.append((pid, rid))
    return sorted(out)


address = st.integers(min_value=0, max_value=2 ** 32 - 1)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(address, min_size=1, max_size=40),
       st.lists(st.tuples(address, st.integers(min_value=0, max_value=2 ** 26)), min_size=1, max_size=15))
def test_range_join_equals_naive_join(spark, pts, spans):
    ranges = [(i, lo, min(lo + w, 2 ** 32 - 1)) for i, (lo, w) in enumerate(spans)]
    # Points at the bounds themselves are always included.
    pts = pts + [lo for _, lo, _ in ranges] + [hi for _, _, hi in ranges] + [None]
    points = list(enumerate(pts))
    pdf = spark.createDataFrame(points, "pid long, p long")
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    got = range_join(pdf, "p", rdf, "lo", "hi", max_fine_buckets=4).select("pid", "rid").collect()
    assert sorted(tuple(r) for r in got) == _naive_range(points, ranges)


def test_range_join_left_keeps_unmatched_and_plans_no_nested_loop(spark):
    pdf = spark.createDataFrame([(1, 5), (2, 100), (3, None), (4, 70000)], "pid long, p long")
    rdf = spark.createDataFrame([(10, 0, 10), (11, 8, 65600), (12, 60000, 70000)],
                                "rid long, lo long, hi long")
    for widest in (64, 1):  # with 1, the second range goes through the coarser buckets
        left = range_join(pdf, "p", rdf, "lo", "hi", "left", widest).select("pid", "rid").collect()
        assert sorted((r[0], r[1]) for r in left) == [(1, 10), (2, 11), (3, None), (4, 12)]
    inner = range_join(pdf, "p", rdf, "lo", "hi")
    inner.collect()
    plan = _plan(inner)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


# ------------------------------------------------------------------ keys

@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_keys_follow_order_without_gaps(spark, partitions):
    rows = [(f"k{i % 13:02d}", i) for i in range(200)]
    random.Random(partitions).shuffle(rows)
    df = spark.createDataFrame(rows, "a string, b long")
    got = dense_keys(df, ["a", "b"], "key", start=3, step=2, partitions=partitions).collect()
    ordered = sorted(rows)
    expect = {r: 3 + 2 * i for i, r in enumerate(ordered)}
    assert {(r["a"], r["b"]): r["key"] for r in got} == expect


# ------------------------------------------------------------------ ordered operators

def _events():
    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 1)
    rows = []
    # One hot key with most rows, a few small keys, NULL keys and tied times.
    for i in range(600):
        rows.append(("hot", base + dt.timedelta(minutes=rnd.randint(0, 5000))))
    for k in range(20):
        for _ in range(rnd.randint(1, 6)):
            rows.append((f"g{k}", base + dt.timedelta(minutes=rnd.randint(0, 5000))))
    for _ in range(5):
        rows.append((None, base + dt.timedelta(minutes=rnd.randint(0, 50))))
    rows.append(("tie", base))
    rows.append(("tie", base))
    return rows


# ------------------------------------------------------------------ merges and mutations

KEYS = ["g", "t", "e"]


def _logs(spark, rows):
    return spark.createDataFrame(rows, "g string, t long, e string, v string")


def test_merge_insert_is_idempotent_and_keeps_null_keys(spark):
    target = _logs(spark, [("a", 1, "in", "t1"), ("b", 2, "out", "t2")])
    source = _logs(spark, [("a", 1, "in", "s1"), ("c", 3, "in", "s2"), ("c", 3, "in", "s3"),
                           (None, 4, "in", "s4")])
    once = merge_insert(target, source, KEYS)
    twice = merge_insert(once, source, KEYS)
    once_rows = sorted(tuple(str(x) for x in r) for r in once.collect())
    assert once_rows == sorted(tuple(str(x) for x in r) for r in [
        ("a", 1, "in", "t1"), ("b", 2, "out", "t2"), ("c", 3, "in", "s2"), ("c", 3, "in", "s3"),
        (None, 4, "in", "s4")])
    # The second run re-inserts only the NULL-key row, which can never match.
    assert twice.count() == 6
    assert twice.where(F.col("g").isNotNull()).count() == once.where(F.col("g").isNotNull()).count()


def test_merge_update_updates_matched_rows_once(spark):
    target = _logs(spark, [("a", 1, "in", "x"), ("a", 1, "in", "y"), ("b", 2, "out", "z"),
                           (None, 3, "in", "w")])
    source = spark.createDataFrame([("a", 1, "in"), ("a", 1, "in"), (None, 3, "in")],
                                   "user string, ts long, ev string")
    out = merge_update(target, source, KEYS, ["user", "ts", "ev"], {"v": F.lit("updated")})
    rows = sorted((r["g"] or "", r["v"]) for r in out.collect())
    assert rows == [("", "w"), ("a", "updated"), ("a", "updated"), ("b", "z")]


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, filled boolean")
    assert sorted(r["id"] for r in delete_where(df, F.col("filled")).collect()) == [2, 3]


def test_update_chain_sees_previous_step(spark):
    df = spark.createDataFrame([("Apples",), ("Kiwi",), (None,)], "name string")
    out = update_chain(df.withColumn("s", F.lit(None).cast("string")), [
        ({"s": F.col("name")}, None),
        ({"s": F.lit("Apple")}, F.col("name") == "Apples"),
        ({"s": F.concat(F.col("s"), F.lit("!"))}, F.col("s") == "Apple"),
    ])
    assert sorted((r["name"] or "", r["s"] or "") for r in out.collect()) == [
        ("", ""), ("Apples", "Apple!"), ("Kiwi", "Kiwi")]


def test_duplicate_keys_and_identical_flag(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 1), (2, "c", 1),
                                (None, "x", 1), (None, "x", 1), (3, "d", 1)],
                               "k long, s string, n long")
    got = {r["k"]: (r["occurrences"], r["identical"]) for r in duplicate_keys(df, ["k"]).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_first_failed_rule_order_and_no_truncation(spark):
    long_name = "n" * 101
    df = spark.createDataFrame([(1, long_name, "i" * 201), (None, "ok", "i" * 201), (None, "ok", "ok"),
                                (2, None, None), (3, "ünï", "x")], "order_uid long, name_on_order string, ingredients string")
    rules = [max_length_rule("name_on_order", 100), max_length_rule("ingredients", 200),
             not_null_rule("order_uid")]
    got = [r["reason"] for r in df.select(first_failed_rule(rules).alias("reason")).collect()]
    assert got == [rules[0].reason, rules[1].reason, rules[2].reason, None, None]


def test_insert_rows_fills_defaults(spark):
    table = spark.createDataFrame([(1, True, "a")], "id long, filled boolean, name string")
    new = spark.createDataFrame([("b",)], "name string")
    out = insert_rows(table, new, {"filled": F.lit(False)})
    got = sorted((r["name"], r["id"], r["filled"]) for r in out.collect())
    assert got == [("a", 1, True), ("b", None, False)]


def test_first_arrivals_keeps_earliest_and_all_null_keys(spark):
    t0 = dt.datetime(2025, 3, 1)
    rows = [("a", 1, "in", "late", t0 + dt.timedelta(hours=2), "f2", 1),
            ("a", 1, "in", "early", t0, "f1", 5),
            ("a", 1, "in", "same-time-later-file", t0, "f3", 1),
            (None, 1, "in", "n1", t0, "f1", 1), (None, 1, "in", "n2", t0, "f1", 1)]
    df = spark.createDataFrame(rows, "g string, t long, e string, v string, landed_ts timestamp_ntz, "
                                     "log_file_name string, log_file_row_id long")
    got = sorted((r["g"] or "", r["v"]) for r in first_arrivals(df, KEYS).collect())
    assert got == [("", "n1"), ("", "n2"), ("a", "early")]


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [("small", f"u{i % 57}") for i in range(3000)] + [("big", f"u{i}") for i in range(20000)]
    rows += [(None, "x"), (None, "y"), ("small", None)]
    df = spark.createDataFrame(rows, "grp string, user string")
    got = {r["grp"]: (r["_n"], r["events"]) for r in approx_distinct_by_group(df, "grp", "user").collect()}
    assert got["small"] == (57, 3001)
    assert got[None] == (2, 2)
    assert abs(got["big"][0] - 20000) <= 0.05 * 20000


# ------------------------------------------------------------------ stored tables

def test_stored_table_versions_are_independent(spark, tmp_path):
    t = StoredTable(spark, str(tmp_path / "t"))
    t.write(spark.createDataFrame([(1,), (2,)], "x long"))
    snap = t.snapshot_to(str(tmp_path / "snap"))
    t.append(spark.createDataFrame([(3,)], "x long"))
    assert sorted(r["x"] for r in t.read().collect()) == [1, 2, 3]
    t.write(t.read().where("x > 1"))
    assert sorted(r["x"] for r in t.read().collect()) == [2, 3]
    t.truncate(t.read().schema)
    assert t.read().count() == 0 and t.read().columns == ["x"]
    assert sorted(r["x"] for r in snap.read().collect()) == [1, 2]


def test_tagged_merge_batch_is_idempotent(spark, tmp_path):
    from sluice.plans.log_tables import merge_new_into
    t = StoredTable(spark, str(tmp_path / "enriched"))
    t.write(_logs(spark, [("a", 1, "in", "t1")]))
    source = _logs(spark, [("a", 1, "in", "s1"), ("b", 2, "in", "s2"), (None, 3, "in", "s3")])
    assert merge_new_into(t, source, KEYS, "batch_1")
    assert not merge_new_into(t, source, KEYS, "batch_1")
    assert sorted(r["v"] for r in t.read().collect()) == ["s2", "s3", "t1"]
    assert merge_new_into(t, source, KEYS, "batch_2")
    assert sorted(r["v"] for r in t.read().collect()) == ["s2", "s3", "s3", "t1"]
