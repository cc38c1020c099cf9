"""Geospatial queries without reference SQL, against plain-Python computations over the tables."""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from sluice.functions.sphere import line_distance
from sluice.plans import ways


def _hav(lng1, lat1, lng2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def _length(parts):
    return sum(_hav(*p[i - 1], *p[i]) for p in parts for i in range(1, len(p)))


def _wkt_parts(w):
    return [[tuple(float(x) for x in pair.split()) for pair in part.split(",")]
            for part in re.findall(r"\(([^()]*)\)", w)]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_way_lengths_and_distances(spark, folder):
    df = pd.read_parquet(f"{folder}/osm_ways.parquet")
    parts = {r.way_id: _wkt_parts(r.coordinates) for r in df.itertuples()}
    got = {r["way_id"]: r["length"] for r in ways.way_lengths(spark, folder).collect()}
    assert got.keys() == parts.keys()
    for k, p in parts.items():
        assert got[k] == pytest.approx(_length(p), rel=1e-9, abs=1e-6)
    first = min(parts)
    a = parts[first]
    dist = {r["id_2"]: (r["id_1"], r["distance"]) for r in ways.way_distances_from_first(spark, folder).collect()}
    assert set(dist) == set(parts) - {first}
    for k, (id_1, d) in dist.items():
        b = parts[k]
        want = line_distance([[v[0] for v in p] for p in a], [[v[1] for v in p] for p in a],
                             [[v[0] for v in p] for p in b], [[v[1] for v in p] for p in b])
        assert id_1 == first
        assert d == pytest.approx(want, rel=1e-9, abs=1e-6)


def _dec8(x):
    return Decimal(repr(x)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


def _parquet_trails(folder):
    df = pd.read_parquet(f"{folder}/trail_points.parquet").drop_duplicates()
    out = {}
    for name, g in df.groupby("trail_name"):
        pts = sorted({(r.sequence_1, _dec8(r.latitude), _dec8(r.longitude)) for r in g.itertuples()})
        out[name] = [(float(lng), float(lat), lng, lat) for _, lng, lat in pts]
    return out


def _features(folder):
    df = pd.read_parquet(f"{folder}/trail_geojson.parquet")
    out = {}
    for r in df.itertuples():
        doc = json.loads(r.geojson)
        feats = doc.get("features") or []
        f = feats[0] if feats else None
        geom = (f or {}).get("geometry")
        props = (f or {}).get("properties")
        if geom is None:
            parts = None
        elif geom["type"] == "LineString":
            parts = [[tuple(c[:2]) for c in geom["coordinates"]]]
        else:
            parts = [[tuple(c[:2]) for c in line] for line in geom["coordinates"]]
        out[r.file_name] = dict(name=(props or {}).get("Name"), geom=geom, props=props,
                                specs=((doc.get("crs") or {}).get("properties") or {}).get("name"),
                                parts=parts)
    return out
