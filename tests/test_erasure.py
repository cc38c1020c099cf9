"""Gamers erased from the stored log tables (log records made up here)."""

from __future__ import annotations

import datetime as dt

from sluice.operators.prefilter import parted, without
from sluice.operators.table_store import StoredTable
from sluice.plans.erasure import erase, permitted
from sluice.plans.log_tables import load_new_files

RAW = "log_file_name string, log_file_row_id bigint, landed_ts timestamp, raw_log string"


def _records(spark, *documents, file="a.json"):
    return spark.createDataFrame([(file, i, dt.datetime(2025, 3, 1), d) for i, d in enumerate(documents, 1)], RAW)


def test_only_the_requested_gamers_go_and_stay_away(spark, tmp_path):
    raw, typed, other = (StoredTable(spark, str(tmp_path / name)) for name in ("raw", "typed", "other"))
    raw.write(_records(spark, '{"user_login":"ann"}', '{"User_Login":" ANN "}', '{"user_login":"anna"}', '{"user_login":null}', '{"friend":{"user_login":"ann"}}',
                       "no json", None, '{"user_login":"bob","USER_LOGIN":"ann"}'))
    load_new_files(raw.read(), typed)
    other.write(typed.read().where("log_file_row_id > 2 AND log_file_row_id < 8"))
    requests = spark.createDataFrame([("Ann",), ("ann",), (None,), ("nobody",)], "login string")
    numbers = lambda table: sorted(r["log_file_row_id"] for r in table.read().collect())
    assert erase(spark, requests, raw, {"typed": typed, "other": other}) == {"typed": 3, "other": 0, "raw": 3}
    assert numbers(raw) == numbers(typed) == numbers(other) == [3, 4, 5, 6, 7]
    assert len(raw.replaced_paths()) == 1 and other.replaced_paths() == []
    before = raw.current_paths()
    assert erase(spark, requests, raw, {"typed": typed, "other": other}) == {"typed": 0, "other": 0, "raw": 0}
    assert raw.current_paths() == before
    later = _records(spark, '{"user_login":"ann"}', '{"user_login":"cat"}', file="b.json")
    load_new_files(permitted(later, requests), typed)
    assert sorted(r["user_login"] or "" for r in typed.read().collect()) == ["", "", "", "", "anna", "cat"]


def test_few_rows_that_stay_need_the_exact_join(spark):
    rows = spark.range(20000).selectExpr("concat('f', id % 3000) AS file", "IF(id % 50 = 0, NULL, id) AS no", "id AS text")
    going = rows.where("no % 100 = 1 OR no IS NULL").select("file", "no")
    staying, rest = parted(rows, going, ["file", "no"])
    assert staying.count() + rest.count() == 20000 and 600 <= rest.count() < 700  # keys with a NULL have no partner
    found = sorted(r["text"] for r in without(rows, going, ["file", "no"]).collect())
    assert found == [i for i in range(20000) if i % 100 != 1]
