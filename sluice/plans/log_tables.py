"""Stored log tables: the typed load, merges into the enriched table, snapshots and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import utc_instant
from ..operators.merge import merge_update, unmatched
from ..operators.table_store import StoredTable
from ..session import job_dir
from ..sources.logs import TYPED_LOG_SCHEMA, current_shape_view, typed_fields, typed_log_rows
from ..tables import read_spread, read_table
from .game_logs import ENRICHED_COLUMNS, MERGE_KEY, enrich, enriched_from_records
from .gamer_analytics import ARRIVAL, first_arrivals


def load_new_files(records: DataFrame, table: StoredTable) -> DataFrame:
    """Append the typed rows of files the table does not hold yet; returns the rows appended.

    A file is identified by its name; files are treated as immutable, so a file
    already present is never loaded again and a rerun appends nothing.
    """
    if not table.exists():
        table.truncate(TYPED_LOG_SCHEMA)
    loaded = table.read().select("log_file_name").distinct()
    fresh = records
    if not loaded.isEmpty():
        # Names are compared and stored first, so that the records needn't be shuffled to find a few new files.
        names = job_dir(table.spark, "new_log_files")
        records.select("log_file_name").distinct().join(loaded, "log_file_name", "left_anti").write.parquet(names)
        new = table.spark.read.parquet(names).withColumnRenamed("log_file_name", "_new")
        fresh = records.join(new, F.col("log_file_name").eqNullSafe(F.col("_new")), "left_semi")
    rows = typed_log_rows(fresh)
    # A run with no new files commits nothing, so scheduled reruns add no segments.
    if rows.isEmpty():
        return rows
    return table.spark.read.parquet(table.append(rows))


def load_game_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landed records into the typed log table, then run the load again (adds nothing)."""
    records = read_spread(spark, sf_dir, "game_log_records")
    table = StoredTable(spark, job_dir(spark, "typed_logs"))
    load_new_files(records, table)
    load_new_files(records, table)
    return table.read()


def truncate_reload_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, empty the table keeping its schema, forget the loaded files and load everything again.

    The loaded-file record is the table itself, so emptying it forgets them.
    """
    records = read_spread(spark, sf_dir, "game_log_records")
    table = StoredTable(spark, job_dir(spark, "typed_logs"))
    load_new_files(records, table)
    table.truncate(TYPED_LOG_SCHEMA)
    load_new_files(records, table)
    return table.read()


SPLIT = (2025, 3, 20)


def _split_enriched(spark, sf_dir):
    records = read_spread(spark, sf_dir, "game_log_records")
    ip, tod = read_table(spark, sf_dir, "ip_locations"), read_table(spark, sf_dir, "time_of_day_lu")
    before = F.col("landed_ts") < utc_instant(*SPLIT)
    # The dates are filtered ahead of parsing, so that each side scans its own files only.
    sides = [enriched_from_records(spark, records.where(side), ip, tod, keep=["landed_ts"]).select(*ENRICHED_COLUMNS)
             for side in (before, ~before)]
    return (*sides, records)


def merge_new_into(table: StoredTable, source: DataFrame, keys: list[str], batch: str) -> bool:
    """Insert the source rows whose key matches no row of ``table``, as batch ``batch``.

    The inserted rows are committed as one segment tagged with the batch name,
    atomically; running the same batch again finds that segment and adds
    nothing.  Source rows with a NULL key part never match, so a new batch
    inserts them all.  Returns whether rows were committed.
    """
    if table.has_tag(batch):
        return False
    table.append(unmatched(source, table.read(), keys), tag=batch)
    return True


def merge_new_enriched_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert unseen events of later files into the enriched table of earlier files.

    The merge is then run again with the same batch, which adds nothing.
    """
    target, source, _ = _split_enriched(spark, sf_dir)
    table = StoredTable(spark, job_dir(spark, "enriched_logs"))
    table.write(target)
    merge_new_into(table, source, MERGE_KEY, "later_files")
    merge_new_into(table, source, MERGE_KEY, "later_files")
    return table.read()


def merge_update_matched_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark enriched rows of earlier files that a later batch of raw logs matches on the event key."""
    target, _, records = _split_enriched(spark, sf_dir)
    later = records.where(F.col("landed_ts") >= utc_instant(*SPLIT))
    source = current_shape_view(later)
    table = StoredTable(spark, job_dir(spark, "enriched_logs"))
    table.write(target)
    table.write(merge_update(table.read(), source, MERGE_KEY,
                             ["user_login", "datetime_iso8601", "user_event"],
                             {"ip_address": F.lit("updated")}))
    return table.read()


def snapshot_enriched_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Back up the enriched table, then update the original; the backup keeps the old rows."""
    records = read_spread(spark, sf_dir, "game_log_records")
    enriched = enriched_from_records(spark, records, read_table(spark, sf_dir, "ip_locations"),
                                     read_table(spark, sf_dir, "time_of_day_lu"))
    root = job_dir(spark, "enriched_logs")
    original = StoredTable(spark, f"{root}/live")
    original.write(enriched)
    backup = original.snapshot_to(f"{root}/backup")
    source = current_shape_view(records)
    original.write(merge_update(original.read(), source, MERGE_KEY,
                                ["user_login", "datetime_iso8601", "user_event"],
                                {"ip_address": F.lit("updated")}))
    return backup.read()


def backlog(records: DataFrame, last_load, data_end) -> DataFrame:
    """Files landed after ``last_load`` with their record count and whole minutes waiting at ``data_end``."""
    pending = records.where(F.col("landed_ts") > last_load)
    return (pending.groupBy("log_file_name")
            .agg(F.min("landed_ts").alias("landed_ts"), F.count(F.lit(1)).alias("records"))
            .select("log_file_name", "landed_ts", "records",
                    F.floor((F.unix_micros(data_end) - F.unix_micros(F.col("landed_ts")))
                            / 60_000_000).cast("bigint").alias("minutes_waiting")))


def log_backlog_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = read_spread(spark, sf_dir, "game_log_records")
    return backlog(records, utc_instant(2025, 4, 1), utc_instant(2025, 4, 8))


def reconcile_counts(feed: DataFrame, enriched: DataFrame, per_file: int = 10) -> DataFrame:
    """Row counts of the pipeline's stages against ``per_file`` records per landed file.

    ``feed`` has the ``log_file_name`` and ``ip_address`` of every record and is read once for all of its counts.
    """
    files = feed.groupBy("log_file_name").agg(F.count(F.lit(1)).alias("raw"), F.count("ip_address").alias("view"))
    counts = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("raw"), F.lit(0)).alias("raw"),
                       F.coalesce(F.sum("view"), F.lit(0)).alias("view"))
    both = counts.join(F.broadcast(enriched.agg(F.count(F.lit(1)).alias("enriched"))))  # one row each
    expected = F.col("files") * per_file
    stage = lambda name, found, aim: F.struct(F.lit(name).alias("stage"), F.col(found).alias("found"), aim.cast("bigint").alias("expected"))
    rows = both.select(F.inline(F.array(stage("files", "files", F.lit(None)), stage("raw_records", "raw", expected),
                                        stage("view_records", "view", expected), stage("enriched_records", "enriched", expected))))
    return rows.withColumn("matches", F.col("found") == F.col("expected"))


def reconcile_pipeline_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the feed once into a typed table, and count every stage from that."""
    typed = StoredTable(spark, job_dir(spark, "typed_logs"))
    typed.write(typed_fields(read_spread(spark, sf_dir, "game_log_records"), keep=ARRIVAL))
    located = enrich(spark, typed.read(), read_table(spark, sf_dir, "ip_locations"),
                     read_table(spark, sf_dir, "time_of_day_lu"), keep=ARRIVAL)
    return reconcile_counts(typed.read(), first_arrivals(located))


BACKLOG_SQL = """
SELECT log_file_name, min(landed_ts) AS landed_ts, count(*)::BIGINT AS records,
       floor((epoch_us(TIMESTAMPTZ '2025-04-08 00:00:00+00') - epoch_us(min(landed_ts))) / 60000000)::BIGINT AS minutes_waiting
FROM game_log_records WHERE landed_ts > TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY log_file_name
"""


def reconcile_sql() -> str:
    from .game_logs import CURRENT_SHAPE_VIEW_SQL
    from .gamer_analytics import _final_enriched_sql
    return "WITH " + _final_enriched_sql() + f"""
, view_rows AS ({CURRENT_SHAPE_VIEW_SQL}),
n AS (SELECT count(DISTINCT log_file_name) AS files FROM game_log_records),
c AS (
  SELECT 'files' AS stage, (SELECT files FROM n) AS found
  UNION ALL SELECT 'raw_records', count(*) FROM game_log_records
  UNION ALL SELECT 'view_records', count(*) FROM view_rows
  UNION ALL SELECT 'enriched_records', count(*) FROM final)
SELECT stage, found::BIGINT AS found,
       CASE WHEN stage <> 'files' THEN (SELECT files FROM n) * 10 END::BIGINT AS expected,
       CASE WHEN stage <> 'files' THEN found = (SELECT files FROM n) * 10 END AS matches
FROM c
"""


def _split_sql() -> str:
    from .game_logs import ENRICHED_WITH_ARRIVAL_SQL
    cols = ("ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, "
            "gamer_ltz_name, game_event_ltz, dow_name, tod_name")
    return f"""
enriched AS ({ENRICHED_WITH_ARRIVAL_SQL}),
target AS (SELECT {cols} FROM enriched WHERE landed_ts < TIMESTAMPTZ '2025-03-20 00:00:00+00'),
source AS (SELECT {cols} FROM enriched WHERE landed_ts >= TIMESTAMPTZ '2025-03-20 00:00:00+00')
"""


def merge_new_sql() -> str:
    return "WITH " + _split_sql() + """
SELECT * FROM target
UNION ALL
SELECT * FROM source s WHERE NOT EXISTS (
  SELECT 1 FROM target t WHERE t.gamer_name = s.gamer_name AND t.game_event_utc = s.game_event_utc
                           AND t.game_event_name = s.game_event_name)
"""


def merge_update_sql() -> str:
    from .game_logs import _TYPED_RECORDS_SQL
    return "WITH " + _TYPED_RECORDS_SQL + ", " + _split_sql() + """
, later AS (SELECT * FROM addr WHERE ip_address IS NOT NULL
            AND landed_ts >= TIMESTAMPTZ '2025-03-20 00:00:00+00')
SELECT CASE WHEN EXISTS (SELECT 1 FROM later l WHERE l.user_login = t.gamer_name
                           AND l.datetime_iso8601 = t.game_event_utc AND l.user_event = t.game_event_name)
            THEN 'updated' ELSE t.ip_address END AS ip_address,
       gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name,
       game_event_ltz, dow_name, tod_name
FROM target t
"""


def reference_sql() -> dict[str, str]:
    from .game_logs import ENRICHED_EVENTS_SQL
    return {"log_backlog_report": BACKLOG_SQL, "reconcile_pipeline_counts": reconcile_sql(),
            "merge_new_enriched_logs": merge_new_sql(),
            "merge_update_matched_logs": merge_update_sql(),
            "snapshot_enriched_logs": ENRICHED_EVENTS_SQL}
