"""Gamers online per hour, against a count at every moment."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sluice.plans import online
from sluice.plans.gamer_analytics import login_logout_sessions

HOUR = dt.timedelta(hours=1)


def counted_at_every_moment(sessions):
    """Rows of (gamer, login, logout) to one tuple per hour, comparing each login with all sessions."""
    sessions = [s for s in sessions if s[2] is not None and s[2] > s[1]]
    found, hours = set(), set()
    for _, login, logout in sessions:
        hour = login.replace(minute=0, second=0, microsecond=0)
        while hour < logout:
            hours.add(hour)
            hour += HOUR
    for hour in hours:
        inside = [(g, max(a, hour), min(b, hour + HOUR)) for g, a, b in sessions if a < hour + HOUR and b > hour]
        at_once = {t: sum(a <= t < b for _, a, b in inside) for _, t, _ in inside}
        peak = max(at_once.values())
        found.add((hour, len({g for g, _, _ in inside}), peak, min(t for t, n in at_once.items() if n == peak),
                   round(sum((b - a).total_seconds() for _, a, b in inside) / 60, 6)))
    return found


def rows_of(df):
    return [(r["hour_utc"], r["gamers"], r["peak_online"], r["peak_at"], round(r["online_minutes"], 6)) for r in df.collect()]


def test_hours_of_built_sessions(spark):
    rng, day = random.Random(3), dt.datetime(2024, 3, 10)
    sessions = []
    for gamer in range(40):  # made-up sessions, many of which start or end at the same moments
        at = day + dt.timedelta(minutes=rng.randrange(0, 200, 5))
        for _ in range(4):
            end = at + dt.timedelta(minutes=rng.choice([0, 5, 10, 55, 60, 130]), microseconds=rng.choice([0, 0, 1]))
            sessions.append((f"g{gamer}", at, rng.choice([end, end, end, None])))
            at = end + dt.timedelta(minutes=rng.choice([0, 5, 20]))
    df = spark.createDataFrame(sessions, "gamer_name string, login_utc timestamp_ntz, logout_utc timestamp_ntz")
    rows = rows_of(online.online_by_hour(df))
    assert len(rows) == len(set(rows)) and set(rows) == counted_at_every_moment(sessions)
    assert online.online_by_hour(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hours_of_the_log_feed(spark, data_root, folder):
    sessions = [(r["gamer_name"], r["login_utc"], r["logout_utc"])
                for r in login_logout_sessions(spark, f"{data_root}/{folder}").collect()]
    rows = rows_of(online.hourly_online_gamers(spark, f"{data_root}/{folder}"))
    assert rows and set(rows) == counted_at_every_moment(sessions)
