"""Rejected log records, weekly retention and address gaps, against DuckDB and on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.plans import game_logs, rejects, retention

from .conftest import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_match_reference_sql(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    assert_same_rows(rejects.enrichment_rejects(spark, sf_dir), duckdb_rows(sf_dir, rejects.REJECTED_RECORDS_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_matches_reference_sql(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    assert_same_rows(retention.gamer_weekly_retention(spark, sf_dir), duckdb_rows(sf_dir, retention.weekly_retention_sql()))


def test_retention_counts_weeks_without_activity(spark):
    at = lambda day: dt.datetime(2024, 1, day, 23, 59)  # 1 January 2024 is a Monday
    events = spark.createDataFrame(
        [("a", at(1)), ("a", at(7)), ("a", at(22)), ("b", at(2)), ("c", at(15)), (None, at(31))],
        "gamer_name string, game_event_utc timestamp_ntz")
    found = {(r["cohort_week"].day, r["week_no"]): (r["gamers"], r["active"], r["retention"])
             for r in retention.weekly_retention(events).collect()}
    assert found == {(1, 0): (2, 2, 1.0), (1, 1): (2, 0, 0.0), (1, 2): (2, 0, 0.0), (1, 3): (2, 1, 0.5),
                     (15, 0): (1, 1, 1.0), (15, 1): (1, 0, 0.0)}


def test_nested_ranges_leave_no_false_gap(spark):
    ranges = spark.createDataFrame([("a", "b", 0, 100), ("c", "d", 10, 20), ("e", "f", 50, 60), ("g", "h", 111, 120)],
                                   "start_ip string, end_ip string, start_ip_int long, end_ip_int long")
    found = {r["start_ip"]: (r["next_start_ip"], r["overlaps_next"], r["gap_addresses"])
             for r in game_logs.range_gaps(ranges).collect()}
    assert found == {"a": ("c", True, 0), "c": ("e", False, 0), "e": ("g", False, 10), "g": (None, None, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_gaps_match_reference_sql(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    assert_same_rows(game_logs.ip_range_gaps(spark, sf_dir), duckdb_rows(sf_dir, game_logs.RANGE_GAPS_SQL))
