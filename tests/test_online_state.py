"""The latest state of each gamer from streamed files, against a sort of all their events."""

from __future__ import annotations

import datetime as dt

from sluice.operators.table_store import StoredTable
from sluice.plans.game_logs import enriched_from_records
from sluice.session import job_dir
from sluice.streaming import online_state
from sluice.tables import read_table

from .conftest import assert_same_rows

FIELDS = ["gamer_name", "game_event_name", "game_event_utc", "country", "region", "city"]


def last_states(events):
    text = lambda value: (value is not None, value or "")
    latest = {}
    for gamer, event, at, *place in events:
        kind = (event or "").strip(" ").lower()
        if gamer is not None and kind in ("login", "logout"):
            rank = (at, kind == "logout", [text(p) for p in place])
            if gamer not in latest or rank > latest[gamer][0]:
                latest[gamer] = (rank, (gamer, kind == "login", at, *place))
    return [row for _, row in latest.values()]


def test_ties_and_late_events(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    events = [("a", "Login", at(5), "US", "CO", "Denver"), ("a", " LOGOUT ", at(5), "US", None, "Denver"), ("b", "login", at(1), "US", "CO", None),
              ("b", "login", at(1), "US", "CO", "Boulder"), (None, "login", at(9), "US", "CO", "Denver"), ("c", "chat", at(2), "US", "CO", "Denver"),
              ("b", "logout", at(0), "KE", "N", "Nairobi")]  # made-up events; the last lands late
    schema = "gamer_name string, game_event_name string, game_event_utc timestamp_ntz, country string, region string, city string"
    table = StoredTable(spark, job_dir(spark, "online_test"))
    for event in events:
        online_state.merge_states(table, spark.createDataFrame([event], schema))
    assert_same_rows(online_state.online_gamers(table), last_states(events))
    assert not online_state.merge_states(table, spark.createDataFrame(events, schema))


def test_streamed_files_in_any_order(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        sf_dir, root = f"{data_root}/{folder}", str(tmp_path / folder)
        records, ip, tod = (read_table(spark, sf_dir, t) for t in ("game_log_records", "ip_locations", "time_of_day_lu"))
        table = StoredTable(spark, f"{root}/table")
        # The second landing repeats some records of the first; the last run finds nothing new.
        for part in ("crc32(log_file_name) % 3 > 0", "crc32(log_file_name) % 3 < 2", None):
            if part:
                records.where(part).repartition(3).write.mode("append").parquet(f"{root}/landing")
            online_state.start_online_state(spark, f"{root}/landing", table, f"{root}/progress", ip, tod, max_files_per_trigger=2).awaitTermination()
        events = enriched_from_records(spark, records, ip, tod).select(*FIELDS).collect()
        assert_same_rows(online_state.online_gamers(table), last_states([tuple(e) for e in events]))
