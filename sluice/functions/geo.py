"""Geography on a sphere, as native Column expressions.

A geography value is ``array<array<struct<lng:double,lat:double>>>``: a list of
parts, each an ordered list of vertices in degrees, longitude first.  A point is
one part with one vertex; a line string is one part; a multi line string has
several parts.  Distances are great-circle distances by the haversine formula on
a sphere of radius 6,371,008.8 m (the mean Earth radius), in metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
RAD = math.pi / 180.0

NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def haversine(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two (longitude, latitude) points in degrees."""
    p1 = lat1 * RAD
    p2 = lat2 * RAD
    dp = (lat2 - lat1) * RAD
    dl = (lng2 - lng1) * RAD
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def distance_from(lng: float, lat: float, to_lng: Column, to_lat: Column) -> Column:
    """Distance in metres from a fixed origin to a point column; the origin folds to constants."""
    return haversine(F.lit(float(lng)), F.lit(float(lat)), to_lng, to_lat)


def point(lng: Column, lat: Column) -> Column:
    """A one-vertex geography from longitude and latitude numbers or numeric text."""
    return F.array(F.array(F.struct(lng.cast("double").alias("lng"),
                                    lat.cast("double").alias("lat"))))


def _pairs(text: Column) -> Column:
    """Vertices of one WKT coordinate list such as ``-105.1 39.7,-105.2 39.8``."""
    nums = F.split(F.trim(text), r"\s*,\s*")
    return F.transform(nums, lambda p: F.struct(
        F.split(F.trim(p), r"\s+").getItem(0).cast("double").alias("lng"),
        F.split(F.trim(p), r"\s+").getItem(1).cast("double").alias("lat")))


def from_wkt(wkt: Column) -> Column:
    """Parse WKT POINT, LINESTRING, MULTIPOINT or MULTILINESTRING text into parts.

    Each parenthesised coordinate list becomes one part.  Text that is not one of
    those kinds gives NULL.
    """
    kind = F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))
    lists = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), F.lit(1))
    parts = F.transform(lists, _pairs)
    return F.when(kind.isin("POINT", "LINESTRING", "MULTILINESTRING", "MULTIPOINT"), parts)


def to_wkt(geo: Column, kind: Column) -> Column:
    """WKT text of a geography of the given kind: POINT, LINESTRING or MULTILINESTRING.

    Each number reads back to the same double.  Another kind, and a geography without vertices, give NULL.
    """
    pair = lambda v: F.concat(plain_number(v["lng"]), F.lit(" "), plain_number(v["lat"]))
    lists = F.transform(geo, lambda part: F.concat(F.lit("("), F.array_join(F.transform(part, pair), ","), F.lit(")")))
    one = F.concat(kind, F.get(lists, F.lit(0)))
    many = F.concat(kind, F.lit("("), F.array_join(lists, ","), F.lit(")"))
    return F.when(F.size(F.flatten(geo)) > 0, F.when(kind.isin("POINT", "LINESTRING"), one).when(kind == "MULTILINESTRING", many))


def unit_vector(lng: Column, lat: Column) -> list[Column]:
    return [F.cos(lat * RAD) * F.cos(lng * RAD), F.cos(lat * RAD) * F.sin(lng * RAD), F.sin(lat * RAD)]


def wkt_point_lng(wkt: Column) -> Column:
    """Longitude of a WKT ``POINT(lng lat)``."""
    return F.regexp_extract(wkt, rf"(?i)POINT\s*\(\s*({NUM})\s+({NUM})\s*\)", 1).try_cast("double")


def wkt_point_lat(wkt: Column) -> Column:
    """Latitude of a WKT ``POINT(lng lat)``."""
    return F.regexp_extract(wkt, rf"(?i)POINT\s*\(\s*({NUM})\s+({NUM})\s*\)", 2).try_cast("double")


def from_geojson_coordinates(coords_json: Column, geom_type: Column) -> Column:
    """Parts of a GeoJSON LineString, MultiLineString, Point or MultiPoint geometry.

    ``coords_json`` is the JSON text of the ``coordinates`` member; a third
    coordinate (elevation) is ignored.
    """
    line = F.from_json(coords_json, "array<array<double>>")
    multi = F.from_json(coords_json, "array<array<array<double>>>")
    single = F.from_json(coords_json, "array<double>")

    def vertices(arr):
        return F.transform(arr, lambda c: F.struct(c.getItem(0).alias("lng"), c.getItem(1).alias("lat")))

    return (F.when(geom_type == "LineString", F.array(vertices(line)))
            .when(geom_type == "MultiPoint", F.array(vertices(line)))
            .when(geom_type == "MultiLineString", F.transform(multi, vertices))
            .when(geom_type == "Point", F.array(F.array(F.struct(single.getItem(0).alias("lng"),
                                                                 single.getItem(1).alias("lat"))))))


def _part_length(part: Column) -> Column:
    n = F.size(part)
    steps = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    seg = F.transform(steps, lambda i: F.when(i < n, haversine(
        F.get(part, i - 1).getField("lng"), F.get(part, i - 1).getField("lat"),
        F.get(part, i).getField("lng"), F.get(part, i).getField("lat"))).otherwise(F.lit(0.0)))
    return F.aggregate(seg, F.lit(0.0), lambda acc, x: acc + x)


def length(geo: Column) -> Column:
    """Sum of great-circle distances between consecutive vertices over all parts."""
    return F.aggregate(F.transform(geo, _part_length), F.lit(0.0), lambda acc, x: acc + x)


def n_points(geo: Column) -> Column:
    """Number of vertices over all parts."""
    return F.size(F.flatten(geo))


def xmin(geo: Column) -> Column:
    return F.array_min(F.transform(F.flatten(geo), lambda v: v.getField("lng")))


def xmax(geo: Column) -> Column:
    return F.array_max(F.transform(F.flatten(geo), lambda v: v.getField("lng")))


def ymin(geo: Column) -> Column:
    return F.array_min(F.transform(F.flatten(geo), lambda v: v.getField("lat")))


def ymax(geo: Column) -> Column:
    return F.array_max(F.transform(F.flatten(geo), lambda v: v.getField("lat")))


def plain_number(x: Column) -> Column:
    """Text of a double with no exponent that reads back to the same double.

    Spark prints the shortest round-trip digits but switches to exponent form
    (``1.0E-4``) outside [1e-3, 1e7); those digits are re-written with the
    decimal point moved, so no digit is added or lost.
    """
    s = x.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3))
    point = F.regexp_extract(s, pattern, 4).cast("int") + 1
    n = F.length(digits)
    body = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
            .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."),
                                digits.substr(point + 1, n))))
    trimmed = F.regexp_replace(F.regexp_replace(body, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(s.rlike("E"), F.concat(sign, trimmed)).otherwise(s)


def radius_box(lng: float, lat: float, radius_m: float):
    """A conservative (min_lng, max_lng, min_lat, max_lat, wraps) box around a circle.

    Used as a cheap prefilter before the exact distance.  Near a pole the box
    covers every longitude; when it crosses the antimeridian ``wraps`` is True and
    the longitude test must be an OR of the two sides.
    """
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.01 + 1e-9
    min_lat, max_lat = lat - dlat, lat + dlat
    if max_lat >= 90 or min_lat <= -90:
        return -180.0, 180.0, max(min_lat, -90.0), min(max_lat, 90.0), False
    ratio = math.sin(radius_m / EARTH_RADIUS_M) / math.cos(math.radians(lat))
    if ratio >= 1:
        return -180.0, 180.0, min_lat, max_lat, False
    dlng = math.degrees(math.asin(ratio)) * 1.01 + 1e-9
    lo, hi = lng - dlng, lng + dlng
    if lo < -180:
        return lo + 360.0, hi, min_lat, max_lat, True
    if hi > 180:
        return lo, hi - 360.0, min_lat, max_lat, True
    return lo, hi, min_lat, max_lat, False


def in_box(lng_col: Column, lat_col: Column, box) -> Column:
    """Whether a point lies in a box from :func:`radius_box`."""
    lo, hi, min_lat, max_lat, wraps = box
    lat_ok = lat_col.between(min_lat, max_lat)
    lng_ok = ((lng_col >= lo) | (lng_col <= hi)) if wraps else lng_col.between(lo, hi)
    return lat_ok & lng_ok
