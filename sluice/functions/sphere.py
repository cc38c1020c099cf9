"""Shortest distance between two geographies along great-circle arcs (numpy helpers).

Vertices become unit vectors.  Two arcs that intersect are 0 apart; otherwise
their distance is the least distance from an endpoint of one arc to the other
arc, where the distance from a point to an arc is the cross-track distance when
the point projects inside the arc and the nearer endpoint's distance otherwise.
A single vertex is treated as a degenerate arc.
"""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_M = 6371008.8


def unit_vectors(lng_lat: np.ndarray) -> np.ndarray:
    lng = np.radians(lng_lat[:, 0])
    lat = np.radians(lng_lat[:, 1])
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


def _haversine_angle(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    # Chord length gives a well-conditioned angle for both small and large separations.
    chord = np.linalg.norm(p - q, axis=-1)
    return 2 * np.arcsin(np.clip(chord / 2, 0.0, 1.0))


def _point_to_arcs(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles from points ``p`` (P,3) to arcs ``a``-``b`` (S,3) as a (P,S) matrix."""
    pe = p[:, None, :]
    ends = np.minimum(_haversine_angle(pe, a[None]), _haversine_angle(pe, b[None]))
    n = np.cross(a, b)
    nn = np.linalg.norm(n, axis=-1)
    ok = nn > 1e-15
    nh = np.where(ok[:, None], n / np.where(ok, nn, 1.0)[:, None], 0.0)
    s = np.einsum("psk,sk->ps", np.broadcast_to(pe, (p.shape[0], a.shape[0], 3)), nh)
    proj = pe - s[..., None] * nh[None]
    inside = ((np.einsum("psk,sk->ps", np.cross(a[None], proj), nh) >= 0)
              & (np.einsum("psk,sk->ps", np.cross(proj, b[None]), nh) >= 0)
              & ok[None] & (np.linalg.norm(proj, axis=-1) > 1e-15))
    cross_track = np.abs(np.arcsin(np.clip(s, -1.0, 1.0)))
    return np.where(inside, np.minimum(cross_track, ends), ends)


def _arcs_intersect(a1, b1, a2, b2) -> np.ndarray:
    """Whether arcs of set 1 (S1) and set 2 (S2) intersect, as a (S1,S2) matrix."""
    n1 = np.cross(a1, b1)
    n2 = np.cross(a2, b2)
    t = np.cross(n1[:, None, :], n2[None, :, :])
    tn = np.linalg.norm(t, axis=-1)
    ok = tn > 1e-15
    th = t / np.where(ok, tn, 1.0)[..., None]
    hit = np.zeros(tn.shape, dtype=bool)
    for sign in (1.0, -1.0):
        c = sign * th
        on1 = ((np.einsum("ijk,ik->ij", np.cross(a1[:, None, :], c), n1) >= 0)
               & (np.einsum("ijk,ik->ij", np.cross(c, b1[:, None, :]), n1) >= 0))
        on2 = ((np.einsum("ijk,jk->ij", np.cross(a2[None, :, :], c), n2) >= 0)
               & (np.einsum("ijk,jk->ij", np.cross(c, b2[None, :, :]), n2) >= 0))
        hit |= on1 & on2
    return hit & ok


def _arcs(lng_parts, lat_parts) -> tuple[np.ndarray, np.ndarray]:
    a, b = [], []
    for lng, lat in zip(lng_parts, lat_parts):
        if lng is None or len(lng) == 0:
            continue
        xyz = unit_vectors(np.stack([np.asarray(lng, dtype=float), np.asarray(lat, dtype=float)], axis=1))
        if len(xyz) == 1:
            a.append(xyz)
            b.append(xyz)
        else:
            a.append(xyz[:-1])
            b.append(xyz[1:])
    if not a:
        return np.zeros((0, 3)), np.zeros((0, 3))
    return np.concatenate(a), np.concatenate(b)


def line_distance(lng1, lat1, lng2, lat2, chunk: int = 512, arcs1=None) -> float | None:
    """Least distance in metres between two geographies.

    Each geography is given as its parts' longitudes and latitudes (lists of
    equally long vertex lists).  ``arcs1`` may pass the first geography's arcs
    when they were already built.
    """
    a1, b1 = arcs1 if arcs1 is not None else _arcs(lng1, lat1)
    a2, b2 = _arcs(lng2, lat2)
    if len(a1) == 0 or len(a2) == 0:
        return None
    best = np.inf
    for i in range(0, len(a1), chunk):
        s1a, s1b = a1[i:i + chunk], b1[i:i + chunk]
        for j in range(0, len(a2), chunk):
            s2a, s2b = a2[j:j + chunk], b2[j:j + chunk]
            if _arcs_intersect(s1a, s1b, s2a, s2b).any():
                return 0.0
            d = min(_point_to_arcs(s1a, s2a, s2b).min(), _point_to_arcs(s1b, s2a, s2b).min(),
                    _point_to_arcs(s2a, s1a, s1b).min(), _point_to_arcs(s2b, s1a, s1b).min())
            best = min(best, d)
    return float(best * EARTH_RADIUS_M)


def distances_to_many(lng1, lat1, others, block: int = 4_000_000) -> list[float | None]:
    """:func:`line_distance` from one geography to each geography of ``others``.

    The arcs of all ``others`` are stacked and measured against the first
    geography in blocks of at most ``block`` arc pairs, then reduced per geography.
    """
    a1, b1 = _arcs(lng1, lat1)
    out: list[float | None] = [None] * len(others)
    arcs_a, arcs_b, owner = [], [], []
    for i, (lng2, lat2) in enumerate(others):
        a2, b2 = _arcs(lng2, lat2)
        if len(a2):
            arcs_a.append(a2)
            arcs_b.append(b2)
            owner.append(np.full(len(a2), i))
    if not arcs_a or len(a1) == 0:
        return out
    a2, b2, owner = np.concatenate(arcs_a), np.concatenate(arcs_b), np.concatenate(owner)
    best = np.empty(len(a2))
    step = max(1, block // max(1, len(a1)))
    for j in range(0, len(a2), step):
        s2a, s2b = a2[j:j + step], b2[j:j + step]
        hit = _arcs_intersect(a1, b1, s2a, s2b).any(axis=0)
        d = np.minimum.reduce([_point_to_arcs(a1, s2a, s2b).min(axis=0),
                               _point_to_arcs(b1, s2a, s2b).min(axis=0),
                               _point_to_arcs(s2a, a1, b1).min(axis=1),
                               _point_to_arcs(s2b, a1, b1).min(axis=1)])
        best[j:j + step] = np.where(hit, 0.0, d)
    per_owner = np.full(len(others), np.inf)
    np.minimum.at(per_owner, owner, best)
    for i in np.unique(owner):
        out[int(i)] = float(per_owner[i] * EARTH_RADIUS_M)
    return out


def distances_from_line(lng1, lat1):
    """A function over Arrow batches: the distance from one geography to each of a batch, None where either is missing."""
    def measure(lng2, lat2):
        import pandas as pd
        given = [i for i, lng in enumerate(lng2) if lng is not None and lng1 is not None]
        out = pd.Series([None] * len(lng2), dtype="float64")
        for i, distance in zip(given, distances_to_many(lng1, lat1, [(lng2[i], lat2[i]) for i in given])):
            out[i] = distance
        return out
    return measure


def _ship_by_value():
    # Executors need not have this package installed: tasks carry this module's code.
    import sys
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
