"""Analytics over the enriched feed against DuckDB, and the estimate against exact counts."""

from __future__ import annotations

import pytest

from sluice.plans import gamer_analytics, log_tables

from .conftest import assert_same_rows, duckdb_rows

CASES = [(gamer_analytics, n) for n in gamer_analytics.reference_sql()] + \
        [(log_tables, n) for n in log_tables.reference_sql()]


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analytics_match_reference_sql(spark, data_root, mod, name, folder):
    sf_dir = f"{data_root}/{folder}"
    df = getattr(mod, name)(spark, sf_dir)
    assert_same_rows(df, duckdb_rows(sf_dir, mod.reference_sql()[name]))


def test_approx_gamers_within_five_percent(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(sf_dir, gamer_analytics.exact_gamers_by_country_sql())}
    got = {r["country"]: (r["approx_gamers"], r["events"])
           for r in gamer_analytics.approx_gamers_by_country(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for country, (n, events) in exact.items():
        assert got[country][1] == events
        if n < 100:
            assert got[country][0] == n
        else:
            assert abs(got[country][0] - n) <= 0.05 * n
