"""How many gamers are online at once, hour by hour, to size game servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefn import micros_ordinal, ntz_from_micros
from .gamer_analytics import login_logout_sessions

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _start_of(unit: int, micros):
    return micros - F.pmod(micros, F.lit(unit))


def online_by_hour(sessions: DataFrame) -> DataFrame:
    """Gamers, peak and online time per UTC hour from ``gamer_name``, ``login_utc`` and ``logout_utc``.

    A gamer is online from the login up to, but not including, the logout; sessions without a
    logout or of no length count nowhere.  Changes shrink to one row per moment before they are
    ordered, and running counts are kept per minute and then over an hour's minutes, so that no
    task orders all moments of a busy hour.
    """
    spans = (sessions.where("logout_utc > login_utc")
             .select("gamer_name", micros_ordinal(F.col("login_utc")).alias("login"),
                     micros_ordinal(F.col("logout_utc")).alias("logout")))
    hours = F.sequence(_start_of(HOUR, F.col("login")), _start_of(HOUR, F.col("logout") - 1), F.lit(HOUR))
    parts = (spans.withColumn("hour", F.explode(hours))
             .select("gamer_name", "hour", F.greatest("login", "hour").alias("start"),
                     F.least("logout", F.col("hour") + HOUR).alias("end")))
    totals = parts.groupBy("hour").agg(F.countDistinct("gamer_name").alias("gamers"),
                                       (F.sum(F.col("end") - F.col("start")) / MINUTE).alias("online_minutes"))

    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    moments = (parts.select("hour", F.inline(F.array(change("start", 1), change("end", -1))))
               .where(F.col("at") < F.col("hour") + HOUR)
               .groupBy("hour", "at").agg(F.sum("change").alias("change"))
               .withColumn("minute", _start_of(MINUTE, F.col("at"))))
    online = F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    minutes = (moments.withColumn("online", online).groupBy("hour", "minute")
               .agg(F.sum("change").alias("change"), F.max(F.struct("online", (-F.col("at")).alias("early"))).alias("top")))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    peak = F.struct((F.coalesce(before, F.lit(0)) + F.col("top.online")).alias("online"), "top.early")
    peaks = minutes.select("hour", peak.alias("peak")).groupBy("hour").agg(F.max("peak").alias("peak"))
    return totals.join(peaks, "hour").select(
        ntz_from_micros(F.col("hour")).alias("hour_utc"), "gamers", F.col("peak.online").alias("peak_online"),
        ntz_from_micros(-F.col("peak.early")).alias("peak_at"), "online_minutes")


def hourly_online_gamers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return online_by_hour(login_logout_sessions(spark, sf_dir))
