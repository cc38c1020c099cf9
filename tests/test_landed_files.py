"""Files in folders: JSON documents, delimited files in their formats, and extents read in place."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from sluice.operators.table_store import StoredTable
from sluice.sources.files import point_extents, read_near
from sluice.sources.folders import load_folder
from sluice.sources.json_check import NOT_JSON, REPEATED_KEY, json_fault, unreadable
from sluice.sources.staged import DelimitedFormat
from sluice.streaming.json_files import NO_ARRAY, read_loaded, read_unreadable, start_json_ingest

SOUND = ['{"a":1}', " [1,2]\n", "null", "1e5", '"x"', '{"a":{"b":1},"c":{"b":1}}', '{"a":1,"A":2}', "[]"]
BROKEN = ['{"a":1} x', "[1,2] 3", '{"a":01}', "{'a':1}", "", "  ", '{"a":NaN}', "1,2", '1,"b":2', "1],[2", '1},{"a":2', '{"a":1,}', '{"a":1', "1\x0c", "-"]
REPEATED = ['{"a":1,"a":2}', '[{"a":{"b":1,"\\u0062":2}}]']


def test_faults_of_json_documents(spark):
    df = spark.createDataFrame([(t,) for t in [*SOUND, *BROKEN, *REPEATED, None]], "t string")
    found = {r["t"]: r["f"] for r in df.select("t", json_fault(F.col("t")).alias("f")).collect()}
    assert found == {t: None for t in [*SOUND, None]} | {t: NOT_JSON for t in BROKEN} | {t: REPEATED_KEY for t in REPEATED}
    assert unreadable(df, "t").count() == len(BROKEN) + len(REPEATED)


def _log(i):
    return {"datetime_iso8601": f"2025-03-01 00:00:{i:02d}", "user_event": "login", "user_login": f"gamer {i}", "ip_address": "1.2.3.4"}


def test_json_files_are_loaded_once_and_broken_ones_reported(spark, tmp_path):
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ckpt")

    def land(name, text):
        path = landing / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    land("a b+c.json", json.dumps([_log(i) for i in range(3)], indent=2))
    land("cut off.json", json.dumps([_log(4)])[:-5])
    start_json_ingest(spark, str(landing), table, ckpt).awaitTermination()
    land("later.json", json.dumps([_log(5), {"unknown": 1}]))
    land("object.json", json.dumps(_log(6)))
    land("empty.json", "[]")
    for _ in range(2):
        start_json_ingest(spark, str(landing), table, ckpt, max_files_per_trigger=1).awaitTermination()
    rows = sorted((r["log_file_name"], r["log_file_row_id"], r["user_login"]) for r in read_loaded(spark, table).collect() if r["user_login"])
    assert rows == [("logs/a b+c.json", i + 1, f"gamer {i}") for i in range(3)] + [("logs/later.json", 1, "gamer 5")]
    assert read_loaded(spark, table).count() == 5
    assert {(r["log_file_name"], r["reason"]) for r in read_unreadable(spark, table).collect()} == {("logs/cut off.json", NOT_JSON), ("logs/object.json", NO_ARRAY)}


def test_names_of_landed_files_never_reach_the_driver(spark, tmp_path):
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), tmp_path / "ckpt"
    for i in range(40):
        path = landing / f"day={i % 3}" / f"{i}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps([_log(i)]))
    (landing / "_being written.json").write_text("[")
    (landing / "empty.json").touch()
    start_json_ingest(spark, str(landing), table, str(ckpt)).awaitTermination()
    # The driver keeps what these logs hold in memory.
    logs = "".join(p.read_text() for folder in ("sources", "offsets") for p in (ckpt / folder).rglob("*") if p.is_file() and p.suffix != ".crc")
    assert logs and ".json" not in logs
    assert sorted(r["log_file_name"] for r in read_loaded(spark, table).collect()) == sorted(f"day={i % 3}/{i}.json" for i in range(40))
    assert read_unreadable(spark, table).count() == 0


def test_a_checkpoint_without_notes_is_refused(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "ckpt/offsets").mkdir(parents=True)
    with pytest.raises(ValueError, match="can't be resumed"):
        start_json_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt"))


def test_a_lasting_load_hears_of_files_that_land_later(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    query = start_json_ingest(spark, str(landing), table, str(tmp_path / "ckpt"), available_now=False, poll="1 second")
    try:
        (landing / "later.json").write_text(json.dumps([_log(1)]))
        for _ in range(60):
            time.sleep(1)
            if any(p.numInputRows for p in query.recentProgress):
                break
        assert [r["log_file_name"] for r in read_loaded(spark, table).collect()] == ["later.json"]
    finally:
        query.stop()


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_large_files_keep_record_numbers_and_load_once(spark, tmp_path, small_splits):
    formats = {"pipes": DelimitedFormat("|", ";", skip_header=1, strip_line_breaks=True, trim=True, drop_empty=True), "quoted": DelimitedFormat(",", "\n", quote='"')}
    (tmp_path / "in/x/pipes").mkdir(parents=True)
    (tmp_path / "in/quoted").mkdir()
    records = [f"{i} | name {i}" for i in range(200)]
    (tmp_path / "in/x/pipes/one.txt").write_text("head|er;" + ";\r\n;".join(records) + ";")
    (tmp_path / "in/x/other.txt").write_text("left alone")
    table = StoredTable(spark, str(tmp_path / "table"))
    assert load_folder(spark, str(tmp_path / "in"), formats, table) == 1
    (tmp_path / "in/quoted/two.csv").write_text('"a,b",c\n,\n"say ""x""",')
    assert [load_folder(spark, str(tmp_path / "in"), formats, table) for _ in range(2)] == [1, 0]
    found = sorted((r["relative_path"], r["record_no"], r["fields"]) for r in table.read().collect())
    assert found == [("quoted/two.csv", 1, ["a,b", "c"]), ("quoted/two.csv", 2, ["", ""]), ("quoted/two.csv", 3, ['say "x"', ""])] + [
        ("x/pipes/one.txt", i + 1, [str(i), f" name {i}".strip()]) for i in range(200)]


def test_extents_tell_which_files_a_search_needs(spark, tmp_path):
    for name, x in (("west", 0.0), ("east", 50.0)):
        spark.createDataFrame([(i, name, x + i, 1.0) for i in range(5)], "no long, trail string, lng double, lat double").coalesce(1).write.parquet(str(tmp_path / name))
    extents = point_extents(spark, str(tmp_path), ["trail"], "no", "lng", "lat")
    assert sorted(tuple(r)[1:] for r in extents.collect()) == [("east", 5, 0, 4, 50.0, 54.0, 1.0, 1.0), ("west", 5, 0, 4, 0.0, 4.0, 1.0, 1.0)]
    assert {r["trail"] for r in read_near(spark, extents, 49, 51, 0, 2).collect()} == {"east"}
    assert read_near(spark, extents, 10, 20, 0, 2) is None
