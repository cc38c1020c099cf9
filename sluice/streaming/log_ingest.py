"""Continuous load of landed log files into the typed log table.

Landed files hold landing-table rows (``log_file_name``, ``log_file_row_id``,
``landed_ts``, ``raw_log``).  The file source remembers, in its checkpoint,
which files it has read, and the Parquet file sink commits each micro-batch
exactly once through its metadata log, so a stop and restart at any point
neither skips nor reloads a file; files landed while stopped are read on the
next start.  Files are treated as immutable once landed.

The typed table keeps ``landed_ts`` beside the declared columns as lineage: the
change-stream merge needs it to pick the earliest arrival of a repeated event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..sources.logs import load_stamp, typed_fields

LANDING_SCHEMA = StructType([
    StructField("log_file_name", StringType()),
    StructField("log_file_row_id", LongType()),
    StructField("landed_ts", TimestampType()),
    StructField("raw_log", StringType()),
])

TYPED_COLUMNS = ["log_file_name", "log_file_row_id", "load_ltz", "datetime_iso8601", "user_event",
                 "user_login", "ip_address"]


def typed_stream(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed files as a stream of typed log rows with ``landed_ts`` lineage."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.parquet(landing_dir)
    # load_stamp() uses current_timestamp(), fixed per micro-batch: the time that batch loaded.
    t = typed_fields(landed, keep=["log_file_name", "log_file_row_id", "landed_ts"])
    return t.select("log_file_name", "log_file_row_id", load_stamp().alias("load_ltz"),
                    "datetime_iso8601", "user_event", "user_login", "ip_address", "landed_ts")


def start_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 poll: str = "1 minute") -> StreamingQuery:
    """Start (or resume) the load of ``landing_dir`` into the Parquet table at ``table_dir``.

    With ``available_now`` the query processes every file present at start, in
    one or more micro-batches, and stops; otherwise it polls every ``poll``.
    """
    typed = typed_stream(spark, landing_dir, max_files_per_trigger)
    writer = (typed.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
    return writer.start()


def read_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the typed log table, in its declared columns."""
    return spark.read.parquet(table_dir).select(*TYPED_COLUMNS)
