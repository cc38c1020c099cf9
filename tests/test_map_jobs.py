"""Places along trails, WKT output, fruit demand and relocated events against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from sluice.functions import geo
from sluice.plans.fruit_demand import fruit_demand
from sluice.plans.game_logs import enrich
from sluice.plans.relocation import LocatedLogs


def test_wkt_reads_back_with_its_kind_and_numbers(spark):
    texts = ["POINT(-105.1 1.0E-5)", "LINESTRING(0.1 0.2, 1e-7 -39.123456789012345)", "MULTILINESTRING((1 2,3 4))", "MULTILINESTRING((1 2,3 4),(5 6,7 8))", "LINESTRING(1 2)", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("g", geo.from_wkt(F.col("t")))
    again = df.withColumn("w", geo.to_wkt(F.col("g"), F.regexp_extract("t", "^[A-Z]+", 0))).withColumn("back", geo.from_wkt(F.col("w")))
    for r in again.collect():
        assert r["g"] == r["back"] and (r["t"] is None or r["w"].split("(")[0] == r["t"].split("(")[0])


def test_longest_fruit_names_count_from_the_left(spark):
    names = ["Apple", "Dragon Fruit", "Fruit Salad Bowl", "Fig", "Dragon"]
    texts = ["Dragon Fruit Salad Bowl", "Dragon  Fruit\tFig fig Fig", "Fruit Salad Bowl Dragon", "  ", None, "Fruit Salad Apple"]
    orders = [(i, i % 2 == 0 or None, t, "2025-03-01") for i, t in enumerate(texts)] + [(1, None, texts[1], "2025-03-01"), (9, False, "Fig", None)]
    df = spark.createDataFrame(orders, "order_uid long, order_filled boolean, ingredients string, day string").withColumn("order_ts", F.col("day").cast("timestamp_ntz")).drop("day")
    expected = Counter()
    for uid, filled, text, day in set(orders):
        words = (text or "").split()
        while words:
            n = max((len(p.split()) for p in names if words[:len(p.split())] == p.split()), default=0)
            item, words = " ".join(words[:n or 1]), words[n or 1:]
            expected[day, item, n > 0, "all"] += 1
            expected[day, item, n > 0, "open"] += filled is not True
    found = Counter()
    for r in fruit_demand(df, spark.createDataFrame([(n,) for n in [*names, None]], "name string")).collect():
        key = (str(r["order_date"]) if r["order_date"] else None, r["item"], r["listed"])
        found[*key, "all"], found[*key, "open"] = r["portions"], r["open_portions"]
    assert +found == +expected


def test_relocation_equals_enriching_anew_and_touches_only_changed_parts(spark, tmp_path):
    ranges = [(i << 24, (i << 24) + 999, f"city {i}", "r", "C", "UTC" if i % 5 else "Bogus/Zone") for i in range(1, 20)]
    schema = "start_ip_int long, end_ip_int long, city string, region string, country string, timezone string"
    before = spark.createDataFrame(ranges, schema)
    after = spark.createDataFrame([(a, b, "moved" if i == 3 else city, r, c, "UTC") for i, (a, b, city, r, c, z) in enumerate(ranges) if i != 7], schema)
    logs = spark.createDataFrame([(f"{i % 21}.0.{i % 2}.{i % 7}", f"gamer {i}", "login", "2025-03-01 10:00:00") for i in range(400)],
                                 "ip_address string, user_login string, user_event string, t string").withColumn("datetime_iso8601", F.col("t").cast("timestamp_ntz"))
    hours = spark.createDataFrame([(h, f"hour {h}") for h in range(24)], "hour long, tod_name string")
    table = LocatedLogs(spark, str(tmp_path / "located"))
    table.build(logs, before, hours)
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    assert rows(table.read()) == rows(enrich(spark, logs, before, hours))
    reader = table.read()
    old = rows(reader)
    assert table.relocate(logs, after, hours) == 5  # one moved, one removed, three with a zone at last
    assert rows(table.read()) == rows(enrich(spark, logs, after, hours)) and rows(reader) == old
    assert table.relocate(logs, after, hours) == 0
