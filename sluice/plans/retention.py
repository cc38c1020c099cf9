"""How many of the gamers first seen in a week come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .gamer_analytics import _final_enriched_sql, final_enriched


def weekly_retention(events: DataFrame) -> DataFrame:
    """Cohort sizes and activity per week from ``gamer_name`` and ``game_event_utc``.

    Weeks start on Monday.  Events shrink to one row per gamer and week before anything is
    gathered per gamer; after the count only one row per cohort is left, as many as there are weeks.
    """
    day = F.to_date("game_event_utc")
    active = (events.where("gamer_name IS NOT NULL AND game_event_utc IS NOT NULL")
              .select("gamer_name", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
              .withColumn("cohort_week", F.min("week").over(Window.partitionBy("gamer_name")))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active")))
    cohorts = (active.groupBy("cohort_week")
               .agg(F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("by_week"),
                    F.max("week").alias("last_week"))
               .withColumn("last_week", F.max("last_week").over(Window.partitionBy())))
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    rows = cohorts.select("cohort_week", "by_week", F.posexplode(weeks).alias("week_no", "week"))
    gamers = F.try_element_at("by_week", F.col("cohort_week"))
    return (rows.select("cohort_week", "week_no", gamers.alias("gamers"),
                        F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0)).cast("bigint").alias("active"))
            .withColumn("retention", F.col("active") / F.col("gamers")))


def gamer_weekly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weekly_retention(final_enriched(spark, sf_dir))


def weekly_retention_sql() -> str:
    return "WITH " + _final_enriched_sql() + """
, activity AS (
  SELECT DISTINCT gamer_name, CAST(date_trunc('week', game_event_utc) AS DATE) AS week
  FROM final WHERE gamer_name IS NOT NULL),
firsts AS (SELECT gamer_name, min(week) AS cohort_week FROM activity GROUP BY gamer_name),
sizes AS (SELECT cohort_week, count(*) AS gamers FROM firsts GROUP BY cohort_week),
counts AS (
  SELECT cohort_week, week, count(*) AS active
  FROM activity JOIN firsts USING (gamer_name) GROUP BY cohort_week, week),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM activity)
SELECT s.cohort_week, CAST(date_diff('day', s.cohort_week, w.week) // 7 AS INTEGER) AS week_no,
       CAST(gamers AS BIGINT) AS gamers, CAST(coalesce(active, 0) AS BIGINT) AS active,
       coalesce(active, 0) / gamers AS retention
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week
LEFT JOIN counts c ON c.cohort_week = s.cohort_week AND c.week = w.week
"""


def reference_sql() -> dict[str, str]:
    return {"gamer_weekly_retention": weekly_retention_sql()}
