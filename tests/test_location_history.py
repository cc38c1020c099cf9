"""Stays of gamers at places, against a walk through each gamer's events."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from sluice.operators.table_store import StoredTable
from sluice.plans import location_history as history
from sluice.plans.gamer_analytics import final_enriched
from sluice.session import job_dir

from .conftest import assert_same_rows

SCHEMA = "gamer_name string, game_event_utc timestamp_ntz, country string, region string, city string, gamer_ltz_name string"


def walked(events):
    """Rows of (gamer, time, four texts of the place) to the expected history."""
    nulls_first = lambda e: (e[0], e[1], [(x is not None, x or "") for x in e[2:]])
    out = []
    for gamer, own in itertools.groupby(sorted((e for e in events if e[0] is not None), key=nulls_first), key=lambda e: e[0]):
        runs = [list(run) for _, run in itertools.groupby(own, key=lambda e: tuple(e[2:]))]
        for i, run in enumerate(runs):
            out.append((gamer, i + 1, *run[0][2:], run[0][1], runs[i + 1][0][1] if i + 1 < len(runs) else None, len(run)))
    return out


def made_up_events(rng, n):
    day = dt.datetime(2024, 5, 1)
    places = [("US", "CO", "Denver", "America/Denver"), ("US", None, "Denver", "America/Denver"), ("KE", "N", None, "Africa/Nairobi")]
    # One gamer has most of the rows, and many events share their time.
    return [(rng.choice(["hot"] * 6 + ["a", "b", None]), day + dt.timedelta(minutes=rng.randrange(n // 2)), *rng.choice(places)) for _ in range(n)]


def test_late_events_correct_the_stored_history(spark):
    events = made_up_events(random.Random(11), 240)
    table = StoredTable(spark, job_dir(spark, "history_test"))
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    for seen in (events[:150], events, [e for e in events if e[0] != "a"]):  # the last run has lost a gamer
        assert history.refresh_history(table, frame(seen))
        assert_same_rows(history.read_history(table), walked(seen))
        versions = table.segments()
        assert not history.refresh_history(table, frame(seen)) and table.segments() == versions
    assert history.stays(frame([])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_the_log_feed(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    events = final_enriched(spark, sf_dir).select("gamer_name", "game_event_utc", *history.PLACE).collect()
    assert_same_rows(history.gamer_location_history(spark, sf_dir), walked([tuple(e) for e in events]))
