"""Column helpers: addresses, timestamps, geography and text encoding."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sluice.functions import geo
from sluice.functions.ip import ip_join_key, ip_to_int
from sluice.functions.timefn import minutes_crossed, parse_iso_ntz, parse_tweet_time, utc_to_zone
from sluice.sources.staged import percent_encode_path


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1.2.3.4", 16909060), (" 10.0.0.1 ", 167772161), ("0.0.0.0", 0),
    ("255.255.255.255", 4294967295), ("256.1.1.1", None), ("1.2.3", None), ("", None),
    ("2001:db8::1", None), ("1.2.3.4.5", None), ("a.b.c.d", None), (None, None),
])
def test_ip_to_int(spark, text, expected):
    assert _one(spark, ip_to_int(F.col("x")), text) == expected


def test_ip_join_key(spark):
    assert _one(spark, ip_join_key(ip_to_int(F.col("x"))), "121.209.155.62") == (121 * 256 + 209)


@pytest.mark.parametrize("text,expected", [
    ("2025-03-01 10:00:00.123", dt.datetime(2025, 3, 1, 10, 0, 0, 123000)),
    ("2025-03-01T10:00:00", dt.datetime(2025, 3, 1, 10, 0, 0)),
    ("2025-03-01 10:00:00", dt.datetime(2025, 3, 1, 10, 0, 0)),
    ("27/02/2025 01:06", None), ("2025-13-01 00:00:00", None), (" 2025-03-01 10:00:00", None),
    (None, None),
])
def test_parse_iso(spark, text, expected):
    assert _one(spark, parse_iso_ntz(F.col("x")), text) == expected


def test_parse_tweet_time(spark):
    got = _one(spark, parse_tweet_time(F.col("x")), "Wed Feb 26 08:33:06 +0000 2025")
    assert got == dt.datetime(2025, 2, 26, 8, 33, 6)
    assert _one(spark, parse_tweet_time(F.col("x")), "2025-02-26") is None


@pytest.mark.parametrize("a,b,expected", [
    ("2025-01-01 00:00:59", "2025-01-01 00:01:01", 1),
    ("2025-01-01 00:01:00", "2025-01-01 00:01:59", 0),
    ("2025-01-01 23:59:30", "2025-01-02 00:00:10", 1),
    ("2025-01-02 00:00:00", "2025-01-01 23:59:00", -1),
])
def test_minutes_crossed(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(
        minutes_crossed(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m"))
    assert df.first()["m"] == expected


@pytest.mark.parametrize("utc,zone,local", [
    ("2025-03-09 08:59:59", "America/Denver", dt.datetime(2025, 3, 9, 1, 59, 59)),
    ("2025-03-09 09:00:00", "America/Denver", dt.datetime(2025, 3, 9, 3, 0, 0)),
    ("2025-03-30 00:59:00", "Europe/London", dt.datetime(2025, 3, 30, 0, 59)),
    ("2025-03-30 01:00:00", "Europe/London", dt.datetime(2025, 3, 30, 2, 0)),
    ("2025-03-01 00:00:00", "Asia/Kathmandu", dt.datetime(2025, 3, 1, 5, 45)),
    ("2025-03-01 00:00:00", "Australia/Adelaide", dt.datetime(2025, 3, 1, 10, 30)),
])
def test_utc_to_zone_applies_daylight_saving(spark, utc, zone, local):
    df = spark.createDataFrame([(utc, zone)], "t string, z string")
    got = df.select(utc_to_zone(F.col("t").cast("timestamp_ntz"), F.col("z")).alias("l")).first()["l"]
    assert got == local


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-09 09:00:00",)], "t string")
    expr = utc_to_zone(F.col("t").cast("timestamp_ntz"), "America/Denver").alias("l")
    before = df.select(expr).first()["l"]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(expr).first()["l"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == dt.datetime(2025, 3, 9, 3, 0)


def _hav(lng1, lat1, lng2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def test_haversine_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (10.0, 20.0, 10.0, 20.0),
                                (0.0, 0.0, 180.0, 0.0), (-104.97, 39.76, -105.0, 39.7)],
                               "a double, b double, c double, d double")
    rows = df.select(geo.haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
                     geo.haversine(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y")).collect()
    assert rows[0]["x"] == pytest.approx(111195.08, abs=0.01)
    assert rows[1]["x"] == 0.0
    assert rows[2]["x"] == pytest.approx(math.pi * 6371008.8, rel=1e-12)
    assert rows[3]["x"] == pytest.approx(_hav(-104.97, 39.76, -105.0, 39.7), rel=1e-12)
    for r in rows:
        assert r["x"] == pytest.approx(r["y"], rel=1e-12)


def test_wkt_parsing_length_and_vertices(spark):
    df = spark.createDataFrame([
        ("LINESTRING(0 0,1 0)",), ("MULTILINESTRING((0 0,1 0),(5 5,5 6,5 7))",),
        ("LINESTRING(3 4)",), ("POINT(-105.1 39.7)",), ("POLYGON((0 0,1 1,1 0,0 0))",)], "w string")
    rows = df.select(geo.length(geo.from_wkt(F.col("w"))).alias("len"),
                     geo.n_points(geo.from_wkt(F.col("w"))).alias("n")).collect()
    assert rows[0]["len"] == pytest.approx(111195.08, abs=0.01) and rows[0]["n"] == 2
    assert rows[1]["len"] == pytest.approx(_hav(0, 0, 1, 0) + _hav(5, 5, 5, 6) + _hav(5, 6, 5, 7))
    assert rows[1]["n"] == 5
    assert rows[2]["len"] == 0.0 and rows[2]["n"] == 1
    assert rows[3]["n"] == 1
    assert rows[4]["len"] is None


@pytest.mark.parametrize("origin", [(-104.92, 39.70), (179.99, 10.0), (-179.99, -5.0),
                                    (0.0, 89.995), (45.0, -89.99)])
def test_radius_prefilter_never_drops_a_point_within_radius(spark, origin):
    import random
    rnd = random.Random(7)
    pts = []
    for _ in range(3000):
        lng = origin[0] + rnd.uniform(-0.2, 0.2) * (1 if abs(origin[1]) < 80 else 900)
        lat = max(-90.0, min(90.0, origin[1] + rnd.uniform(-0.03, 0.03)))
        lng = ((lng + 180.0) % 360.0) - 180.0
        pts.append((lng, lat))
    df = spark.createDataFrame(pts, "lng double, lat double")
    box = geo.radius_box(origin[0], origin[1], 2000.0)
    kept = df.where(geo.in_box(F.col("lng"), F.col("lat"), box)).collect()
    kept_set = {(r["lng"], r["lat"]) for r in kept}
    inside = [p for p in pts if _hav(origin[0], origin[1], p[0], p[1]) <= 2000.0]
    assert inside, "the sample should have points inside the radius"
    assert all(p in kept_set for p in inside)


@pytest.mark.parametrize("x", [1e-4, 1e-9, 12345678.5, -104.9363637, 39.6181563, 0.0, 1e21, -3.5e-7])
def test_plain_number_round_trips(spark, x):
    text = _one(spark, geo.plain_number(F.col("x")), x, "x double")
    assert "e" not in text.lower()
    assert float(text) == x


def test_percent_encoding(spark):
    got = _one(spark, percent_encode_path(F.col("x")), "a b/ç_1-2.png?x=1")
    assert got == "a%20b/%C3%A7_1-2.png%3Fx%3D1"
