"""Physical plans: joins stay equi joins, scans read only what they need, no Python in hot paths."""

from __future__ import annotations

from sluice.plans import game_logs, gamer_analytics, tweets


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_plan(spark, sf0001):
    from sluice.tables import read_table
    records = read_table(spark, sf0001, "game_log_records")
    df = game_logs.enriched_from_records(spark, records, read_table(spark, sf0001, "ip_locations"),
                                         read_table(spark, sf0001, "time_of_day_lu"))
    plan = _physical(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # The landing scan reads only the document text.
    assert "ReadSchema: struct<raw_log:string>" in plan
    # Each document is parsed once: the parse appears in a single generator.
    assert _optimized(df).count("from_json") == 1 or _optimized(df).count("jsontostructs") == 1


def test_session_window_is_split_by_range_partition(spark, sf0001):
    df = gamer_analytics.game_session_lengths(spark, sf0001)
    plan = _optimized(df)
    assert "windowspecdefinition(_pid" in plan
    assert "BatchEvalPython" not in _physical(df)


def test_tweet_normalization_is_one_stage(spark, sf0001):
    plan = _physical(tweets.tweet_hashtags(spark, sf0001))
    assert "Exchange" not in plan and "Generate" in plan


def test_enrichment_ignores_session_zone(spark, sf0001):
    from sluice.tables import read_table

    def run():
        records = read_table(spark, sf0001, "game_log_records")
        df = game_logs.enriched_from_records(spark, records, read_table(spark, sf0001, "ip_locations"),
                                             read_table(spark, sf0001, "time_of_day_lu"))
        return sorted(tuple(str(x) for x in r) for r in df.collect())

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        denver = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == denver and len(utc) > 0
