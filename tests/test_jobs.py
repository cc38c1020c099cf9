"""Jobs that write tables or whose values are partly open: their laws on the given tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sluice.plans import log_tables, orders, tweets
from sluice.sources.files import read_parquet_with_lineage, rows_per_file

from .conftest import assert_same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


LOG_COLS = ["log_file_name", "log_file_row_id", "datetime_iso8601", "user_event", "user_login",
            "ip_address"]


def test_load_rerun_and_truncate_reload_equal_one_load(spark, folder):
    once = log_tables.load_game_logs(spark, folder)
    reloaded = log_tables.truncate_reload_logs(spark, folder)
    raw = pd.read_parquet(f"{folder}/game_log_records.parquet")
    assert once.count() == reloaded.count() == len(raw)
    a = sorted(tuple(str(x) for x in r) for r in once.select(*LOG_COLS).collect())
    b = sorted(tuple(str(x) for x in r) for r in reloaded.select(*LOG_COLS).collect())
    assert a == b
    assert once.select("load_ltz").distinct().count() == 1


def test_append_orders_with_defaults(spark, folder):
    raw = pd.read_parquet(f"{folder}/smoothie_orders.parquet")
    out = orders.append_orders_with_defaults(spark, folder)
    new = raw[raw.ingredients.notna()]
    assert out.count() == len(raw) + len(new)
    top = raw.order_uid.max()
    added = out.where(F.col("order_uid") > int(top)).collect()
    assert len(added) == len(new)
    assert len({r["order_uid"] for r in added}) == len(added)
    assert {r["order_filled"] for r in added} == {False}
    assert len({r["order_ts"] for r in added}) == 1
    assert sorted((r["name_on_order"] or "", r["ingredients"]) for r in added) == sorted(
        (n if isinstance(n, str) else "", i) for n, i in zip(new.name_on_order, new.ingredients))


def test_load_tweets(spark, folder):
    got = tweets.load_tweets(spark, folder)
    raw = pd.read_parquet(f"{folder}/tweet_docs.parquet")
    assert got.count() == len(raw)
    import json
    rows = []
    for r in raw.itertuples():
        d = json.loads(r.raw_status)
        ts = d.get("created_at")
        parsed = dt.datetime.strptime(ts, "%a %b %d %H:%M:%S +0000 %Y") if isinstance(ts, str) else None
        tags = (d.get("entities") or {}).get("hashtags")
        rows.append((r.file_name, d.get("id"), parsed, (d.get("user") or {}).get("name"),
                     (d.get("user") or {}).get("screen_name"), d.get("text"), d.get("lang"),
                     len(tags) if isinstance(tags, list) else 0))
    assert_same_rows(got, rows)


def test_parquet_lineage_numbers_rows_within_files(spark, tmp_path):
    src = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "id long, v string")
    src.coalesce(2).write.parquet(str(tmp_path / "a"))
    src.limit(3).coalesce(1).write.parquet(str(tmp_path / "b"))
    df = read_parquet_with_lineage(spark, str(tmp_path))
    counts = {r["file_name"].rsplit("/", 1)[0].rsplit("/", 1)[1]: 0 for r in df.collect()}
    for r in df.collect():
        counts[r["file_name"].rsplit("/", 1)[0].rsplit("/", 1)[1]] += 1
    assert counts == {"a": 10, "b": 3}
    per_file = {r["file_name"]: sorted(x["file_row_number"] for x in df.where(F.col("file_name") == r["file_name"]).collect())
                for r in rows_per_file(df).collect()}
    assert all(v == list(range(1, len(v) + 1)) for v in per_file.values())


def test_enforced_unique_constraint_rejects_duplicates(spark, folder):
    from sluice.operators.mutations import DuplicateKeys
    raw = pd.read_parquet(f"{folder}/smoothie_orders.parquet")
    ids = raw.order_uid.dropna()
    if ids.duplicated().any():
        with pytest.raises(DuplicateKeys):
            orders.order_uid_duplicates(spark, folder, enforce=True)
    else:
        assert orders.order_uid_duplicates(spark, folder, enforce=True).count() == 0


def test_conform_orders_quarantine_reasons(spark, folder):
    import glob
    ok = orders.conform_orders(spark, folder)
    # The quarantine sits beside the conforming rows in the job's folder.
    root = ok.inputFiles()[0].split("/checked/")[0].replace("file:", "")
    bad = orders.quarantined_orders(spark, root).collect()
    raw = pd.read_parquet(f"{folder}/smoothie_orders.parquet")

    def reason(r):
        if isinstance(r.name_on_order, str) and len(r.name_on_order) > 100:
            return "name_on_order longer than 100 characters"
        if isinstance(r.ingredients, str) and len(r.ingredients) > 200:
            return "ingredients longer than 200 characters"
        if pd.isna(r.order_uid):
            return "order_uid is null"
        return None

    want = sorted(x for x in (reason(r) for r in raw.itertuples()) if x)
    assert sorted(r["reason"] for r in bad) == want
    assert ok.count() + len(bad) == len(raw)
    assert glob.glob(f"{root}/checked/status=*")
