"""Log records that enrichment leaves out, kept with the reason so they can be repaired and reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ip import ip_to_int
from ..operators.range_join import range_join
from ..operators.table_store import StoredTable
from ..session import job_dir
from ..sources.logs import typed_fields
from ..tables import read_spread, read_table
from .game_logs import _TYPED_RECORDS_SQL, known_zones

LANDED = ["log_file_name", "log_file_row_id", "landed_ts", "raw_log"]


def address_verdicts(spark: SparkSession, addresses: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """For every address (``_ip_int``) inside a range, whether any of its ranges has a known time zone."""
    ranges = ip_locations.select("start_ip_int", "end_ip_int", F.coalesce(
        F.col("timezone").isin(known_zones(spark)), F.lit(False)).alias("_zone_known"))
    return (range_join(addresses, "_ip_int", ranges, "start_ip_int", "end_ip_int")
            .groupBy("_ip_int").agg(F.max("_zone_known").alias("_zone_known")))


def rejected_records(spark: SparkSession, records: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Landed records that enrichment drops, each with the first reason that applies.

    Addresses are looked up once each, so a hot address costs one row in the range join.
    """
    typed = (typed_fields(records, keep=LANDED)
             .withColumn("_ip_int", ip_to_int(F.col("ip_address"))))
    known = address_verdicts(spark, typed.select("_ip_int").where("_ip_int IS NOT NULL").distinct(), ip_locations)
    # Records without an address get negative keys: they match nothing and spread over all tasks.
    spread = -1 - F.pmod(F.xxhash64("log_file_name", "log_file_row_id"), F.lit(1_000_000))
    judged = (typed.withColumn("_key", F.coalesce("_ip_int", spread))
              .join(known.withColumnRenamed("_ip_int", "_key"), "_key", "left"))
    reason = (F.when(F.col("ip_address").isNull(), "no address")
              .when(F.col("_ip_int").isNull(), "bad address")
              .when(F.col("datetime_iso8601").isNull(), "bad time")
              .when(F.col("_zone_known").isNull(), "no range")
              .when(~F.col("_zone_known"), "no zone"))
    return (judged.withColumn("reason", reason).where("reason IS NOT NULL")
            .select("log_file_name", "log_file_row_id", "landed_ts", "reason", "raw_log"))


def enrichment_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rejected records to a quarantine table and return it as read back."""
    quarantine = StoredTable(spark, job_dir(spark, "enrichment_rejects"))
    quarantine.write(rejected_records(spark, read_spread(spark, sf_dir, "game_log_records"),
                                      read_table(spark, sf_dir, "ip_locations")))
    return quarantine.read()


REJECTED_RECORDS_SQL = "WITH " + _TYPED_RECORDS_SQL + """
, ranges AS (
  SELECT start_ip_int, end_ip_int,
         coalesce(timezone IN (SELECT name FROM pg_timezone_names()), false) AS zone_known
  FROM ip_locations),
verdicts AS (
  SELECT d.ip_int, bool_or(r.zone_known) AS zone_known
  FROM (SELECT DISTINCT ip_int FROM addr WHERE ip_int IS NOT NULL) d
  JOIN ranges r ON d.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
  GROUP BY d.ip_int)
SELECT log_file_name, log_file_row_id, landed_ts,
       CASE WHEN ip_address IS NULL THEN 'no address'
            WHEN a.ip_int IS NULL THEN 'bad address'
            WHEN datetime_iso8601 IS NULL THEN 'bad time'
            WHEN v.zone_known IS NULL THEN 'no range'
            ELSE 'no zone' END AS reason, raw_log
FROM addr a LEFT JOIN verdicts v ON a.ip_int = v.ip_int
WHERE datetime_iso8601 IS NULL OR NOT coalesce(v.zone_known, false)
"""

REFERENCE_SQL = {"enrichment_rejects": REJECTED_RECORDS_SQL}
