"""Analytics over the enriched game log table: sessions, event lists and activity counts.

The enriched table is the one the change-stream merge maintains: every located
event, one row per event key (gamer, UTC time, event) from its earliest arrival,
and every row whose key has a NULL part.  :func:`final_enriched` computes that
table in one batch pass for reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import format_millis, minutes_crossed
from ..operators.ordered import lead_by_key, ordered_concat_by_key
from ..operators.prefilter import parted
from ..tables import read_spread, read_table
from .game_logs import ENRICHED_COLUMNS, MERGE_KEY, enriched_from_records

ARRIVAL = ["landed_ts", "log_file_name", "log_file_row_id"]


def first_arrivals(enriched: DataFrame, keys: list[str] = MERGE_KEY,
                   arrival: list[str] = ARRIVAL) -> DataFrame:
    """One row per complete key, from its earliest arrival; rows with a NULL key part all kept.

    ``min_by`` aggregates partially before the shuffle, so a hot key arrives at
    its reducer as one row per map task.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    others = [c for c in enriched.columns if c not in keys]
    # A number of its own keeps each row without a complete key in a group of its own.
    best = (enriched.withColumn("_lone", F.when(~complete, F.monotonically_increasing_id()))
            .groupBy(*keys, "_lone")
            .agg(F.min_by(F.struct(*[F.col(c) for c in others]),
                          F.struct(*[F.col(c) for c in arrival])).alias("_row")))
    return best.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def stored_first_arrivals(rows: DataFrame) -> DataFrame:
    """:func:`first_arrivals` of stored or cached rows.  Only events that may stand there twice are shuffled whole."""
    keyed = rows.withColumn("_event", F.xxhash64(*MERGE_KEY))
    twice = keyed.dropna(subset=MERGE_KEY).groupBy("_event").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single, rest = parted(keyed, twice, ["_event"])
    return single.select(rows.columns).union(first_arrivals(rest.select(rows.columns)).select(rows.columns))


def final_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enriched table as the incremental merge leaves it after all files have arrived."""
    records = read_spread(spark, sf_dir, "game_log_records")
    enriched = enriched_from_records(spark, records, read_table(spark, sf_dir, "ip_locations"),
                                     read_table(spark, sf_dir, "time_of_day_lu"), keep=ARRIVAL)
    return first_arrivals(enriched).select(*ENRICHED_COLUMNS)


def session_lengths(enriched: DataFrame) -> DataFrame:
    """Each event paired with the same gamer's next event in local time, minutes between them."""
    paired = lead_by_key(enriched.select("gamer_name", "game_event_ltz"), ["gamer_name"],
                         ["game_event_ltz"], F.col("game_event_ltz"), "logout")
    return paired.select("gamer_name", F.col("game_event_ltz").alias("login"), "logout",
                         F.coalesce(minutes_crossed(F.col("game_event_ltz"), F.col("logout")),
                                    F.lit(0)).cast("bigint").alias("game_session_length"))


def game_session_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minutes to each gamer's next event, longest first."""
    return session_lengths(final_enriched(spark, sf_dir)).orderBy(
        F.col("game_session_length").desc())


def login_logout_pairs(enriched: DataFrame) -> DataFrame:
    """Logins paired with the gamer's next event when that event is a logout."""
    kind = F.lower(F.trim(F.col("game_event_name")))
    events = (enriched.where(F.col("gamer_name").isNotNull() & F.col("game_event_utc").isNotNull())
              .withColumn("_kind", kind).where(F.col("_kind").isin("login", "logout"))
              .withColumn("_logout_first", (F.col("_kind") == "logout").cast("int"))
              .select("gamer_name", "game_event_utc", "_kind", "_logout_first"))
    nxt = F.struct(F.col("game_event_utc").alias("t"), F.col("_kind").alias("k"))
    paired = lead_by_key(events, ["gamer_name"], ["game_event_utc", "_logout_first"], nxt, "_n")
    logout = F.when(F.col("_n").getField("k") == "logout", F.col("_n").getField("t"))
    return (paired.where(F.col("_kind") == "login")
            .select("gamer_name", F.col("game_event_utc").alias("login_utc"),
                    logout.alias("logout_utc"))
            .withColumn("minutes", minutes_crossed(F.col("login_utc"), F.col("logout_utc"))
                        .cast("bigint")))


def login_logout_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return login_logout_pairs(final_enriched(spark, sf_dir))


def gamer_event_time_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per gamer, every local event time (milliseconds) ascending, joined by ' / '."""
    e = final_enriched(spark, sf_dir).select("gamer_name", "game_event_ltz")
    return ordered_concat_by_key(e, ["gamer_name"], ["game_event_ltz"],
                                 format_millis(F.col("game_event_ltz")), " / ",
                                 "login_and_logout", "events")


def events_by_daypart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events, distinct gamers and logins per country, local weekday and time of day."""
    e = final_enriched(spark, sf_dir)
    is_login = (F.lower(F.trim(F.col("game_event_name"))) == "login").cast("bigint")
    return (e.groupBy("country", "dow_name", "tod_name")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("gamer_name").alias("gamers"),
                 F.coalesce(F.sum(is_login), F.lit(0)).cast("bigint").alias("logins")))


def daily_active_gamers_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct gamers and events per local calendar day and country."""
    e = final_enriched(spark, sf_dir).withColumn("local_date", F.to_date("game_event_ltz"))
    return (e.groupBy("local_date", "country")
            .agg(F.countDistinct("gamer_name").alias("active_gamers"),
                 F.count(F.lit(1)).alias("events")))


def approx_distinct_by_group(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                             exact_below: int = 200) -> DataFrame:
    """Approximate distinct ``value`` per ``group``, exact for small groups.

    A HyperLogLog sketch per group costs a few kilobytes whatever the group's
    size.  Groups whose estimate is under ``exact_below`` are recounted exactly in
    a second pass restricted to those groups (their distinct values are few, so
    the dedupe is cheap); large groups keep the sketch estimate.
    """
    est = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_approx"),
                                F.count(F.lit(1)).alias("events"))
    # The list of small groups is left to adaptive execution, which broadcasts
    # it only when its measured size is below the broadcast threshold.
    small = est.where(F.col("_approx") < exact_below).select(group)
    exact = (df.join(small, df[group].eqNullSafe(small[group]), "left_semi")
             .groupBy(group).agg(F.countDistinct(value).alias("_exact")))
    joined = est.join(exact, est[group].eqNullSafe(exact[group]), "left").select(
        est[group], F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("_n"),
        "events")
    return joined


def approx_gamers_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct gamers and exact events per country.

    The two columns the estimate reads are stored once, so the sketch pass and
    the exact recount of small countries scan a narrow table instead of
    recomputing the enrichment.
    """
    from ..operators.table_store import StoredTable
    from ..session import job_dir
    narrow = StoredTable(spark, job_dir(spark, "country_gamers"))
    narrow.write(final_enriched(spark, sf_dir).select("country", "gamer_name"))
    r = approx_distinct_by_group(narrow.read(), "country", "gamer_name")
    return r.select("country", F.col("_n").alias("approx_gamers"), "events")


def _final_enriched_sql() -> str:
    from .game_logs import ENRICHED_WITH_ARRIVAL_SQL
    return f"""
enriched AS ({ENRICHED_WITH_ARRIVAL_SQL}),
final AS (
  SELECT * EXCLUDE (landed_ts, log_file_name, log_file_row_id) FROM enriched
  WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND game_event_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gamer_name, game_event_utc, game_event_name
                             ORDER BY landed_ts, log_file_name, log_file_row_id) = 1
  UNION ALL
  SELECT * EXCLUDE (landed_ts, log_file_name, log_file_row_id) FROM enriched
  WHERE gamer_name IS NULL OR game_event_utc IS NULL OR game_event_name IS NULL)
"""


def session_lengths_sql() -> str:
    return "WITH " + _final_enriched_sql() + """
SELECT gamer_name, game_event_ltz AS login,
       lead(game_event_ltz) OVER (PARTITION BY gamer_name ORDER BY game_event_ltz) AS logout,
       coalesce(date_diff('minute', game_event_ltz, logout), 0)::BIGINT AS game_session_length
FROM final
"""


def login_logout_sql() -> str:
    return "WITH " + _final_enriched_sql() + """
, e AS (
  SELECT gamer_name, game_event_utc, lower(trim(game_event_name)) AS kind FROM final
  WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL
    AND lower(trim(game_event_name)) IN ('login', 'logout')),
n AS (
  SELECT *, lead(game_event_utc) OVER w AS next_utc, lead(kind) OVER w AS next_kind FROM e
  WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, kind = 'logout'))
SELECT gamer_name, game_event_utc AS login_utc,
       CASE WHEN next_kind = 'logout' THEN next_utc END AS logout_utc,
       date_diff('minute', game_event_utc, CASE WHEN next_kind = 'logout' THEN next_utc END)::BIGINT AS minutes
FROM n WHERE kind = 'login'
"""


def event_time_lists_sql() -> str:
    return "WITH " + _final_enriched_sql() + """
SELECT gamer_name,
       string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S.%g'), ' / ' ORDER BY game_event_ltz) AS login_and_logout,
       count(*)::BIGINT AS events
FROM final GROUP BY gamer_name
"""


def daypart_counts_sql() -> str:
    return "WITH " + _final_enriched_sql() + """
SELECT country, dow_name, tod_name, count(*)::BIGINT AS events,
       count(DISTINCT gamer_name)::BIGINT AS gamers,
       coalesce(sum(CASE WHEN lower(trim(game_event_name)) = 'login' THEN 1 ELSE 0 END), 0)::BIGINT AS logins
FROM final GROUP BY country, dow_name, tod_name
"""


def daily_active_sql() -> str:
    return "WITH " + _final_enriched_sql() + """
SELECT CAST(game_event_ltz AS DATE) AS local_date, country,
       count(DISTINCT gamer_name)::BIGINT AS active_gamers, count(*)::BIGINT AS events
FROM final GROUP BY 1, 2
"""


def exact_gamers_by_country_sql() -> str:
    """Exact distinct gamers per country (the estimate must stay within 5% of these)."""
    return "WITH " + _final_enriched_sql() + """
SELECT country, count(DISTINCT gamer_name)::BIGINT AS approx_gamers, count(*)::BIGINT AS events
FROM final GROUP BY country
"""


def reference_sql() -> dict[str, str]:
    return {
        "game_session_lengths": session_lengths_sql(),
        "login_logout_sessions": login_logout_sql(),
        "gamer_event_time_lists": event_time_lists_sql(),
        "events_by_daypart": daypart_counts_sql(),
        "daily_active_gamers_by_country": daily_active_sql(),
        "gamer_daily_sessions": daily_sessions_sql(),
    }


def gamer_daily_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per gamer and UTC day of the login: logins, completed sessions and their total minutes.

    Built on the login-logout pairing; a login without a following logout counts
    as a login but not as a session.
    """
    pairs = login_logout_pairs(final_enriched(spark, sf_dir))
    return (pairs.groupBy("gamer_name", F.to_date("login_utc").alias("login_date"))
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.count("logout_utc").alias("sessions"),
                 F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("session_minutes")))


def daily_sessions_sql() -> str:
    return "WITH p AS (" + login_logout_sql() + """)
SELECT gamer_name, CAST(login_utc AS DATE) AS login_date, count(*)::BIGINT AS logins,
       count(logout_utc)::BIGINT AS sessions, coalesce(sum(minutes), 0)::BIGINT AS session_minutes
FROM p GROUP BY 1, 2
"""
