"""Line-to-line great-circle distances against dense sampling."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sluice.functions.sphere import EARTH_RADIUS_M, line_distance, unit_vectors


def _sampled(lng1, lat1, lng2, lat2, steps=400):
    def points(lngs, lats):
        out = []
        for lng, lat in zip(lngs, lats):
            xyz = unit_vectors(np.stack([np.asarray(lng, float), np.asarray(lat, float)], axis=1))
            if len(xyz) == 1:
                out.append(xyz)
            for a, b in zip(xyz[:-1], xyz[1:]):
                omega = math.acos(max(-1.0, min(1.0, float(a @ b))))
                t = np.linspace(0, 1, steps)[:, None]
                if omega < 1e-12:
                    out.append(np.repeat(a[None], steps, 0))
                else:
                    out.append((np.sin((1 - t) * omega) * a + np.sin(t * omega) * b) / math.sin(omega))
        return np.concatenate(out)
    p, q = points(lng1, lat1), points(lng2, lat2)
    d = np.linalg.norm(p[:, None, :] - q[None, :, :], axis=-1)
    return 2 * math.asin(min(1.0, d.min() / 2)) * EARTH_RADIUS_M


CASES = [
    # two parallel short lines
    ([[0.0, 1.0]], [[0.0, 0.0]], [[0.0, 1.0]], [[0.01, 0.01]]),
    # a point against a line, projecting inside the segment
    ([[0.5]], [[0.2]], [[0.0, 1.0]], [[0.0, 0.0]]),
    # a point beyond the end of a segment
    ([[2.0]], [[0.3]], [[0.0, 1.0]], [[0.0, 0.0]]),
    # multi-part against a Denver-like polyline
    ([[-105.0, -104.99], [-104.9, -104.91, -104.92]], [[39.7, 39.71], [39.75, 39.76, 39.74]],
     [[-104.95, -104.96, -104.97]], [[39.72, 39.73, 39.725]]),
    # identical single points
    ([[10.0]], [[10.0]], [[10.0]], [[10.0]]),
]


@pytest.mark.parametrize("lng1,lat1,lng2,lat2", CASES)
def test_line_distance_matches_sampling(lng1, lat1, lng2, lat2):
    got = line_distance(lng1, lat1, lng2, lat2)
    want = _sampled(lng1, lat1, lng2, lat2)
    assert got <= want + 1e-6
    assert got == pytest.approx(want, abs=max(0.5, want * 1e-3))


def test_crossing_is_zero_and_symmetric():
    a = ([[0.0, 1.0]], [[0.0, 1.0]])
    b = ([[0.0, 1.0]], [[1.0, 0.0]])
    assert line_distance(*a, *b) == 0.0
    c = ([[-105.0, -104.99, -104.98]], [[39.7, 39.72, 39.71]])
    d = ([[-104.9, -104.95]], [[39.6, 39.65]])
    assert line_distance(*c, *d) == pytest.approx(line_distance(*d, *c), rel=1e-9)


def test_batch_form_equals_pairwise():
    from sluice.functions.sphere import distances_to_many
    a = CASES[4][:2]
    others = [(c[2], c[3]) for c in CASES] + [([[-104.9]], [[39.8]])]
    got = distances_to_many(a[0], a[1], others, block=7)
    want = [line_distance(a[0], a[1], o[0], o[1]) for o in others]
    assert got == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_distances_from_a_chosen_way(spark):
    from sluice.functions import geo
    from sluice.plans.ways import distances_from
    from pyspark.sql import functions as F
    lines = [(1, "LINESTRING(0 0,0 1)"), (2, "LINESTRING(-1 0.5,1 0.5)"), (3, None), (4, "POINT(0 2)")]
    ways = spark.createDataFrame(lines, "way_id bigint, wkt string").withColumn("geo", geo.from_wkt(F.col("wkt")))
    found = {r["id_2"]: r["distance"] for r in distances_from(ways, ways.where("way_id = 1")).collect()}
    assert found[2] == 0 and found[3] is None and abs(found[4] - 111195.08) < 1 and len(found) == 3
    assert distances_from(ways.limit(0), ways.limit(0)).count() == 0
