"""The incremental merge, stored tables and parsers on inputs that are odd or arrive oddly (made up here)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.ip import ip_to_int
from sluice.functions.timefn import parse_iso_ntz
from sluice.operators.table_store import StoredTable
from sluice.plans.gamer_analytics import first_arrivals, stored_first_arrivals
from sluice.sources.staged import DelimitedFormat, split_fields
from sluice.streaming.enriched_merge import _settled_and_merged, committed_segments, compact, merge_batch, read_enriched

TYPED = ("landed_ts timestamp, log_file_name string, log_file_row_id bigint, datetime_iso8601 timestamp_ntz, "
         "user_event string, user_login string, ip_address string")


def _lookups(spark):
    ip = spark.createDataFrame([("10.0.0.0", "10.0.0.255", 167772160, 167772415, 2560, "Old Town", "R1", "AA", None, "UTC"),
                                ("10.0.1.0", "10.0.1.255", 167772416, 167772671, 2560, "New Town", "R2", "BB", None, "UTC")],
                               "start_ip string, end_ip string, start_ip_int bigint, end_ip_int bigint, join_key bigint, "
                               "city string, region string, country string, postal string, timezone string")
    return ip, spark.createDataFrame([(h, f"h{h}") for h in range(24)], "hour bigint, tod_name string")


def test_result_does_not_depend_on_how_files_meet_in_batches(spark, tmp_path):
    at = lambda h: dt.datetime(2025, 3, 1, h)
    event = (at(1), "login", "ann")
    files = [[(at(9), "nowhere.json", 1, at(2), "login", "bob", "99.9.9.9")],  # in no known range
             [(at(8), "late.json", 1, *event, "10.0.1.7")],
             [(at(5), "early.json", 1, *event, "10.0.0.7"), (at(5), "early.json", 2, at(1), "login", None, "10.0.0.7")]]
    results = []
    for name, batches in (("one", [sum(files, [])]), ("each", files), ("reversed", files[::-1])):
        root = str(tmp_path / name)
        for number, rows in enumerate(batches):
            for _ in range(2):  # a replayed batch changes nothing
                merge_batch(spark, spark.createDataFrame(rows, TYPED), number, root, *_lookups(spark))
        results.append(sorted((r["gamer_name"] or "", r["city"]) for r in read_enriched(spark, root).collect()))
    assert results == [[("", "Old Town"), ("ann", "Old Town")]] * 3


def test_table_accepts_writes_after_a_failed_one_and_remembers_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.append(spark.range(3), tag="first")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        table.append(broken, tag="second")
    table.append(spark.range(2), tag="second")
    assert table.read().count() == 5
    table.write(table.read().where("id > 0"))
    assert table.has_tag("first") and table.read().count() == 3
    table.truncate(table.read().schema)
    assert not table.has_tag("first") and table.read().count() == 0


def test_only_a_quote_around_a_whole_field_protects_separators(spark):
    fmt = DelimitedFormat(field_sep=",", quote='"')
    records = {'Vine,12" pole,3,4': ["Vine", '12" pole', "3", "4"], '"a, ""b""",c': ['a, "b"', "c", None, None],
               '"a\nb",,"",d"': ["a\nb", "", "", 'd"'], '"open,x': ['"open', "x", None, None], "": ["", None, None, None]}
    df = spark.createDataFrame([(r,) for r in records], "record string")
    for row in df.select("record", F.array(*split_fields(F.col("record"), fmt, 4)).alias("fields")).collect():
        assert row["fields"] == records[row["record"]]


def test_a_trailing_line_feed_spoils_times_and_addresses(spark):
    df = spark.createDataFrame([("2025-03-01 10:00:00", "1.2.3.4"), ("2025-03-01 10:00:00\n", "1.2.3.4\n")], "t string, ip string")
    assert [tuple(x is None for x in r) for r in df.select(parse_iso_ntz(F.col("t")), ip_to_int(F.col("ip"))).collect()] == [(False, False), (True, True)]


def test_compaction_changes_no_row_and_merges_go_on(spark, tmp_path):
    at = lambda h, day=1: dt.datetime(2025, 3, day, h)
    batches = [[(at(9), "b.json", 1, at(1), "login", "ann", "10.0.1.7"), (at(9), "b.json", 2, at(1), "login", None, "10.0.0.7")],
               [(at(9, 2), "c.json", 1, at(1, 2), "login", "bob", "10.0.0.7")],
               [(at(5), "a.json", 1, at(1), "login", "ann", "10.0.0.7")],  # arrives late, but landed first
               [(at(9, 3), "d.json", 1, at(1, 2), "login", "bob", "10.0.1.7"), (at(9, 3), "d.json", 2, at(1, 3), "login", "cat", "10.0.0.7")]]
    rows = lambda df: sorted((r["gamer_name"] or "", r["city"]) for r in df.collect())
    plain, root = str(tmp_path / "plain"), str(tmp_path / "compacted")
    for number, batch in enumerate(batches):
        for path in (plain, root):
            merge_batch(spark, spark.createDataFrame(batch, TYPED), number, path, *_lookups(spark))
        if number == 1:
            reader, before = read_enriched(spark, root), rows(read_enriched(spark, root))
            assert compact(spark, root) and not compact(spark, root)
            merge_batch(spark, spark.createDataFrame(batch, TYPED), number, root, *_lookups(spark))  # a replay of what is compacted
        assert rows(read_enriched(spark, root)) == rows(read_enriched(spark, plain))
    assert rows(reader) == before
    assert compact(spark, root) and len(committed_segments(spark, root)) == 1
    assert rows(read_enriched(spark, root)) == rows(read_enriched(spark, plain)) == [("", "Old Town"), ("ann", "Old Town"), ("bob", "Old Town"), ("cat", "Old Town")]


def test_only_repeated_events_are_aggregated(spark):
    rows = spark.range(3000).selectExpr(
        "IF(id % 100 = 7, NULL, concat('g', id % 2900)) AS gamer_name", "TIMESTAMP_NTZ'2025-03-01 10:00:00' AS game_event_utc", "'login' AS game_event_name",
        "TIMESTAMP'2025-03-02 10:00:00Z' AS landed_ts", "'a.json' AS log_file_name", "3000 - id AS log_file_row_id").localCheckpoint()
    plain = lambda df: sorted(map(str, df.select(rows.columns).collect()))
    assert plain(stored_first_arrivals(rows)) == plain(first_arrivals(rows))
    assert stored_first_arrivals(rows).count() == 3000 - 99


def test_settled_dates_are_compacted_without_a_shuffle(spark, tmp_path):
    at, root = lambda day: dt.datetime(2025, 3, day, 9), str(tmp_path / "table")
    for number, days in enumerate([(1, 2), (2, 3), (3, 4)]):
        batch = [(at(9), f"{number}.json", day, at(day), "login", f"gamer {number}", "10.0.0.7") for day in days]
        merge_batch(spark, spark.createDataFrame(batch, TYPED), number, root, *_lookups(spark))
        if number == 1:
            assert compact(spark, root)
    settled, merged = _settled_and_merged(spark, root, committed_segments(spark, root))
    days = lambda df: sorted(r["event_date"].day for r in df.collect())
    assert (days(settled), days(merged)) == ([1, 2, 2], [3, 3, 4])
    assert "Exchange" not in settled._jdf.queryExecution().toString()
    assert compact(spark, root) and read_enriched(spark, root).count() == 6
