"""DuckDB SQL stating what some queries return, used to check the Spark plans.

Each constant is written against the input tables registered as views under
their own names.  Only queries whose result SQL can state exactly appear.
"""

from __future__ import annotations


def by_query() -> dict[str, str]:
    """Query name to its reference SQL."""
    from . import (catalog, game_logs, gamer_analytics, ip_lookup, log_tables, orders, places, rejects, retention,
                   shared, trails, tweets, ways)
    out: dict[str, str] = {}
    for mod in (catalog, game_logs, ip_lookup, orders, places, rejects, shared, trails, tweets, ways):
        out.update(getattr(mod, "REFERENCE_SQL", {}))
    out.update(gamer_analytics.reference_sql())
    out.update(log_tables.reference_sql())
    out.update(retention.reference_sql())
    return out
