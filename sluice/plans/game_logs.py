"""The game log pipeline: typed logs, IP geolocation, local time and time of day.

Enrichment turns each located log event into eleven columns: the address, gamer
and event, the UTC time, the place of the address range, the range's time zone,
the wall-clock time there, its weekday and the time-of-day label of its hour.
Events without a time, without a range or whose range has no usable zone are
dropped, as they cannot be placed in local time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ip import ip_join_key, ip_to_int
from ..functions.timefn import utc_to_zone
from ..operators.range_join import range_join
from ..sources.logs import current_shape_view, typed_fields, with_feed_shape
from ..tables import read_spread, read_table

ENRICHED_COLUMNS = ["ip_address", "gamer_name", "game_event_name", "game_event_utc", "city",
                    "region", "country", "gamer_ltz_name", "game_event_ltz", "dow_name",
                    "tod_name"]

MERGE_KEY = ["gamer_name", "game_event_utc", "game_event_name"]


def known_zones(spark: SparkSession) -> list[str]:
    """Region time-zone ids the session's JVM can convert to.

    The list is fixed by the JVM's time-zone database (about 600 ids), not by the data.
    """
    try:
        return sorted(str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        import zoneinfo
        return sorted(zoneinfo.available_timezones())


def usable_ranges(spark: SparkSession, ip_locations: DataFrame) -> DataFrame:
    """Address ranges whose zone is a known IANA id; the others cannot give local times.

    The membership test is a hash-set lookup evaluated in the scan's stage.
    """
    zones = ", ".join("'" + z.replace("'", "''") + "'" for z in known_zones(spark))
    return (ip_locations.select("start_ip_int", "end_ip_int", "city", "region", "country",
                                "timezone")
            .where(F.expr(f"timezone IN ({zones})")))


def hour_labels(time_of_day: DataFrame) -> DataFrame:
    """The hour lookup restricted to hours 0-23; with unique hours it has at most 24 rows."""
    return F.broadcast(time_of_day.where(F.col("hour").between(0, 23))
                       .select(F.col("hour").cast("int").alias("_tod_hour"), "tod_name"))


def enrich(spark: SparkSession, logs: DataFrame, ip_locations: DataFrame,
           time_of_day: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enrich typed log rows (``ip_address``, ``user_login``, ``user_event``, ``datetime_iso8601``).

    ``keep`` names extra columns of ``logs`` carried through (for lineage).
    """
    keep = keep or []
    located = (logs
               .where(F.col("datetime_iso8601").isNotNull())
               .withColumn("_ip_int", ip_to_int(F.col("ip_address")))
               .where(F.col("_ip_int").isNotNull()))
    joined = range_join(located, "_ip_int", usable_ranges(spark, ip_locations),
                        "start_ip_int", "end_ip_int")
    with_local = joined.select(
        *[F.col(c) for c in keep],
        F.col("ip_address"),
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        "city", "region", "country",
        F.col("timezone").alias("gamer_ltz_name"),
        utc_to_zone(F.col("datetime_iso8601"), F.col("timezone")).alias("game_event_ltz"),
    ).withColumn("dow_name", F.dayname("game_event_ltz"))
    labels = hour_labels(time_of_day)
    out = with_local.join(labels, F.hour("game_event_ltz") == labels["_tod_hour"], "left")
    return out.select(*keep, *ENRICHED_COLUMNS)


def enriched_from_records(spark: SparkSession, records: DataFrame, ip_locations: DataFrame,
                          time_of_day: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enrich landing-table records directly (parse, locate, localize, label)."""
    keep = keep or []
    return enrich(spark, typed_fields(records, keep=keep), ip_locations, time_of_day, keep=keep)


# ---------------------------------------------------------------- registered queries

def _inputs(spark, sf_dir):
    return (read_spread(spark, sf_dir, "game_log_records"), read_table(spark, sf_dir, "ip_locations"),
            read_table(spark, sf_dir, "time_of_day_lu"))


def enrich_game_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every located log event with place, zone, local time, weekday and time of day.

    Writes the enriched table to the job folder and returns it as read back.
    """
    from ..session import job_dir
    from ..operators.table_store import StoredTable
    records, ip_locations, tod = _inputs(spark, sf_dir)
    table = StoredTable(spark, job_dir(spark, "enriched_logs"))
    table.write(enriched_from_records(spark, records, ip_locations, tod))
    return table.read()


def game_logs_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed fields of current-shape records (those carrying an IP address), raw text kept."""
    return current_shape_view(read_spread(spark, sf_dir, "game_log_records"))


def log_feed_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of old-shape, new-shape and unrecognized records, with their file counts."""
    records = read_spread(spark, sf_dir, "game_log_records")
    return (with_feed_shape(records, ["log_file_name"])
            .groupBy("shape")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("log_file_name").alias("files")))


def ip_address_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct address text of the logs with its integer, join key and record count."""
    t = typed_fields(read_spread(spark, sf_dir, "game_log_records"))
    counted = (t.where(F.col("ip_address").isNotNull())
               .groupBy("ip_address").agg(F.count(F.lit(1)).alias("records")))
    ip_int = ip_to_int(F.col("ip_address"))
    return counted.select("ip_address", ip_int.alias("ip_int"),
                          ip_join_key(ip_int).alias("join_key"), "records")


def ip_range_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ranges holding each distinct valid address (trimmed) seen in the logs.

    Addresses are deduplicated before the range join, so a hot address costs one
    row there.
    """
    t = typed_fields(read_spread(spark, sf_dir, "game_log_records"))
    addrs = (t.select(F.trim("ip_address").alias("ip_address"))
             .withColumn("ip_int", ip_to_int(F.col("ip_address")))
             .where(F.col("ip_int").isNotNull())
             .distinct())
    ranges = read_table(spark, sf_dir, "ip_locations").select(
        "start_ip_int", "end_ip_int", "start_ip", "end_ip", "city", "region", "country", "timezone")
    joined = range_join(addrs, "ip_int", ranges, "start_ip_int", "end_ip_int")
    return joined.select("ip_address", "ip_int", "start_ip", "end_ip", "city", "region",
                         "country", "timezone")


def render_event_in_zones(spark: SparkSession, sf_dir: str,
                          zones: dict[str, str] | None = None) -> DataFrame:
    """Each timed event's UTC time beside its wall-clock time in several fixed zones."""
    zones = zones or {"nairobi": "Africa/Nairobi", "funafuti": "Pacific/Funafuti",
                      "shanghai": "Asia/Shanghai", "denver": "America/Denver"}
    t = typed_fields(read_spread(spark, sf_dir, "game_log_records"),
                     keep=["log_file_name", "log_file_row_id"])
    t = t.where(F.col("datetime_iso8601").isNotNull())
    return t.select("log_file_name", "log_file_row_id",
                    F.col("datetime_iso8601").alias("event_utc"),
                    *[utc_to_zone(F.col("datetime_iso8601"), z).alias(name)
                      for name, z in zones.items()])


def hour_label_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each time-of-day label with the hours it covers, ascending."""
    tod = read_table(spark, sf_dir, "time_of_day_lu")
    return (tod.groupBy("tod_name")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("hour")),
                                         lambda h: h.cast("string")), ",").alias("hours"),
                 F.count("hour").alias("n_hours")))




# Typed fields of every landed record, shared by the statements below.
_TYPED_RECORDS_SQL = r"""
typed AS (
  SELECT log_file_name, log_file_row_id, landed_ts, raw_log,
         json_extract_string(raw_log, '$.ip_address') AS ip_address,
         json_extract_string(raw_log, '$.user_event') AS user_event,
         json_extract_string(raw_log, '$.user_login') AS user_login,
         CASE WHEN regexp_full_match(json_extract_string(raw_log, '$.datetime_iso8601'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN TRY_CAST(replace(json_extract_string(raw_log, '$.datetime_iso8601'), 'T', ' ') AS TIMESTAMP)
         END AS datetime_iso8601
  FROM game_log_records
),
addr AS (
  SELECT *, CASE WHEN regexp_full_match(trim(ip_address), '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
                  AND split_part(trim(ip_address), '.', 1)::BIGINT <= 255
                  AND split_part(trim(ip_address), '.', 2)::BIGINT <= 255
                  AND split_part(trim(ip_address), '.', 3)::BIGINT <= 255
                  AND split_part(trim(ip_address), '.', 4)::BIGINT <= 255
             THEN split_part(trim(ip_address), '.', 1)::BIGINT * 16777216
                + split_part(trim(ip_address), '.', 2)::BIGINT * 65536
                + split_part(trim(ip_address), '.', 3)::BIGINT * 256
                + split_part(trim(ip_address), '.', 4)::BIGINT END AS ip_int
  FROM typed
)
"""

CURRENT_SHAPE_VIEW_SQL = "WITH " + _TYPED_RECORDS_SQL + """
SELECT ip_address, user_event, user_login, datetime_iso8601, raw_log FROM addr
WHERE ip_address IS NOT NULL
"""

FEED_SHAPE_COUNTS_SQL = """
WITH s AS (
  SELECT log_file_name,
         CASE WHEN json_extract(raw_log, '$.agent') IS NOT NULL
                   AND json_type(json_extract(raw_log, '$.agent')) <> 'NULL' THEN 'old'
              WHEN json_extract(raw_log, '$.ip_address') IS NOT NULL
                   AND json_type(json_extract(raw_log, '$.ip_address')) <> 'NULL' THEN 'new'
              ELSE 'unknown' END AS shape
  FROM game_log_records)
SELECT shape, count(*)::BIGINT AS records, count(DISTINCT log_file_name)::BIGINT AS files
FROM s GROUP BY shape
"""

ADDRESS_INTEGERS_SQL = "WITH " + _TYPED_RECORDS_SQL + """
SELECT ip_address, any_value(ip_int) AS ip_int, any_value(ip_int // 65536) AS join_key,
       count(*)::BIGINT AS records
FROM addr WHERE ip_address IS NOT NULL GROUP BY ip_address
"""

ADDRESS_RANGES_SQL = "WITH " + _TYPED_RECORDS_SQL + """
, d AS (SELECT DISTINCT trim(ip_address) AS ip_address, ip_int FROM addr WHERE ip_int IS NOT NULL)
SELECT d.ip_address, d.ip_int, l.start_ip, l.end_ip, l.city, l.region, l.country, l.timezone
FROM d JOIN ip_locations l ON d.ip_int BETWEEN l.start_ip_int AND l.end_ip_int
"""

EVENT_ZONE_TIMES_SQL = "WITH " + _TYPED_RECORDS_SQL + """
SELECT log_file_name, log_file_row_id, datetime_iso8601 AS event_utc,
       timezone('Africa/Nairobi', datetime_iso8601 AT TIME ZONE 'UTC') AS nairobi,
       timezone('Pacific/Funafuti', datetime_iso8601 AT TIME ZONE 'UTC') AS funafuti,
       timezone('Asia/Shanghai', datetime_iso8601 AT TIME ZONE 'UTC') AS shanghai,
       timezone('America/Denver', datetime_iso8601 AT TIME ZONE 'UTC') AS denver
FROM addr WHERE datetime_iso8601 IS NOT NULL
"""

# Enrichment with a plain range join; zones are checked against the time-zone database.
ENRICHED_EVENTS_SQL = "WITH " + _TYPED_RECORDS_SQL + """
, zones AS (SELECT name FROM pg_timezone_names()),
located AS (
  SELECT a.landed_ts, a.log_file_name, a.log_file_row_id, a.ip_address, a.user_login AS gamer_name, a.user_event AS game_event_name,
         a.datetime_iso8601 AS game_event_utc, l.city, l.region, l.country,
         l.timezone AS gamer_ltz_name,
         timezone(l.timezone, a.datetime_iso8601 AT TIME ZONE 'UTC') AS game_event_ltz
  FROM addr a JOIN ip_locations l ON a.ip_int BETWEEN l.start_ip_int AND l.end_ip_int
  WHERE a.datetime_iso8601 IS NOT NULL AND l.timezone IN (SELECT name FROM zones))
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
       gamer_ltz_name, game_event_ltz, strftime(game_event_ltz, '%a') AS dow_name, t.tod_name
FROM located LEFT JOIN time_of_day_lu t ON hour(game_event_ltz) = t.hour
"""

# The same enrichment keeping each row's arrival (landed time, file, row) for deduplication.
ENRICHED_WITH_ARRIVAL_SQL = ENRICHED_EVENTS_SQL.replace(
    "SELECT ip_address, gamer_name,", "SELECT landed_ts, log_file_name, log_file_row_id, ip_address, gamer_name,")

HOUR_LABEL_LISTS_SQL = """
SELECT tod_name, string_agg(CAST(hour AS VARCHAR), ',' ORDER BY hour) AS hours,
       count(hour)::BIGINT AS n_hours
FROM time_of_day_lu GROUP BY tod_name
"""

REFERENCE_SQL = {
    "game_logs_view": CURRENT_SHAPE_VIEW_SQL,
    "log_feed_shapes": FEED_SHAPE_COUNTS_SQL,
    "ip_address_integers": ADDRESS_INTEGERS_SQL,
    "ip_range_lookup": ADDRESS_RANGES_SQL,
    "render_event_in_zones": EVENT_ZONE_TIMES_SQL,
    "enrich_game_logs": ENRICHED_EVENTS_SQL,
    "hour_label_lists": HOUR_LABEL_LISTS_SQL,
}


def late_event_report(spark: SparkSession, sf_dir: str, late_minutes: int = 60) -> DataFrame:
    """Per landed file: its records, how many events are late, and the largest delay.

    An event is late when its time is more than ``late_minutes`` before its
    file's landing time; late events are still loaded and merged like any other,
    so this sizes how far back a merge must look.
    """
    from ..functions.timefn import minute_ordinal
    t = typed_fields(read_spread(spark, sf_dir, "game_log_records"),
                     keep=["log_file_name", "landed_ts"])
    # Both sides as microseconds since 1970-01-01 00:00 UTC, independent of the session zone:
    # the landing instant from its epoch, the event from its UTC wall clock.
    event = F.col("datetime_iso8601")
    delay = F.col("_delay")
    t = t.withColumn("_delay", F.unix_micros("landed_ts") - minute_ordinal(event) * 60_000_000
                     - (F.date_part(F.lit("SECOND"), event) * 1_000_000).cast("bigint"))
    return (t.groupBy("log_file_name")
            .agg(F.min("landed_ts").alias("landed_ts"), F.count(F.lit(1)).alias("records"),
                 F.count(F.when(delay > late_minutes * 60_000_000, True)).alias("late_records"),
                 F.floor(F.max(delay) / 60_000_000).cast("bigint").alias("max_delay_minutes")))


def range_gaps(ranges: DataFrame) -> DataFrame:
    """Each address range with the next range in start order, whether the two overlap, and the gap between them.

    A gap counts only addresses that no earlier range covers, so a range nested in a wider one
    leaves none.  The whole table is one ordered sequence, range-partitioned so no task holds it all.
    """
    from ..operators.ordered import lead_by_key, running_max
    order = ["start_ip_int", "end_ip_int"]
    reached = running_max(ranges.select("start_ip", "end_ip", *order), order, "end_ip_int", "reached")
    nxt = lead_by_key(reached, [], order,
                      F.struct(F.col("start_ip").alias("ip"), F.col("start_ip_int").alias("n")), "next_range")
    start = F.col("next_range").getField("n")
    gap = start - F.col("reached") - 1
    return nxt.select("start_ip", "end_ip", F.col("next_range").getField("ip").alias("next_start_ip"),
                      (start <= F.col("end_ip_int")).alias("overlaps_next"),
                      F.when(gap > 0, gap).otherwise(F.lit(0)).cast("bigint").alias("gap_addresses"))


def ip_range_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlaps and gaps in the address location table."""
    return range_gaps(read_table(spark, sf_dir, "ip_locations"))


LATE_EVENTS_SQL = "WITH " + _TYPED_RECORDS_SQL + """
, d AS (SELECT log_file_name, landed_ts,
               epoch_us(landed_ts) - epoch_us(datetime_iso8601) AS delay FROM addr)
SELECT log_file_name, min(landed_ts) AS landed_ts, count(*)::BIGINT AS records,
       count(CASE WHEN delay > 3600000000 THEN 1 END)::BIGINT AS late_records, floor(max(delay) / 60000000)::BIGINT AS max_delay_minutes
FROM d GROUP BY log_file_name
"""

RANGE_GAPS_SQL = """
WITH n AS (
  SELECT start_ip, end_ip, end_ip_int, max(end_ip_int) OVER (ORDER BY start_ip_int, end_ip_int) AS reached,
         lead(start_ip) OVER (ORDER BY start_ip_int, end_ip_int) AS next_start_ip,
         lead(start_ip_int) OVER (ORDER BY start_ip_int, end_ip_int) AS next_start
  FROM ip_locations)
SELECT start_ip, end_ip, next_start_ip, next_start <= end_ip_int AS overlaps_next,
       CASE WHEN next_start - reached - 1 > 0 THEN next_start - reached - 1 ELSE 0 END::BIGINT AS gap_addresses
FROM n
"""

REFERENCE_SQL["late_event_report"] = LATE_EVENTS_SQL
REFERENCE_SQL["ip_range_gaps"] = RANGE_GAPS_SQL
