"""Continuous load of JSON log files, as they land in a folder, into the typed log table.

Each file holds one JSON array of log records.  File name and row number come from the file itself.

Folders may hold millions of small files, more than the driver can keep track of.  So tasks list the folder and
note the names of new files in a table beside the checkpoint.  The stream reads these notes, and its tasks
open the files.  A name is noted once, and the notes are the only record of what has been seen.

Files that can't be read are kept in quarantine with their reason.  Both kinds of rows go
through one file sink, which commits a micro-batch as a whole, so a stop and restart at any
point neither loses nor repeats a record or a reported file.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.table_store import path_exists
from ..sources.folders import files_below, open_store
from ..sources.json_check import NOT_JSON, json_fault
from ..sources.logs import load_stamp, typed_fields
from .log_ingest import TYPED_COLUMNS

NO_ARRAY = "no array"
NOTES = "log_file_name string"
HELD_BYTES = 16 << 20  # text that a task holds before it passes it on


def log_rows(files: DataFrame) -> DataFrame:
    """Typed log rows of whole files (log_file_name, document), and one row with a ``reason`` for each unreadable file."""
    fault = json_fault(F.col("document"))
    checked = files.withColumn("fault", fault).withColumn("records", F.from_json("document", "array<string>"))
    reason = F.when(F.col("fault") == NOT_JSON, F.col("fault")).when(F.col("records").isNull() | ~F.col("document").rlike(r"^\s*\["), NO_ARRAY)
    checked = checked.withColumn("reason", reason)
    one = F.array(F.lit(None).cast("string"))
    rows = checked.select("log_file_name", "reason", F.when(F.col("reason").isNotNull(), F.col("document")).alias("document"),
                          F.posexplode(F.when(F.col("reason").isNull(), F.col("records")).otherwise(one)).alias("at", "raw_log"))
    rows = rows.withColumn("log_file_row_id", F.when(F.col("reason").isNull(), F.col("at") + 1).cast("bigint"))
    typed = typed_fields(rows, keep=["log_file_name", "log_file_row_id", "reason", "document"])
    return typed.withColumn("load_ltz", load_stamp()).select(
        *TYPED_COLUMNS, "reason", "document", F.when(F.col("reason").isNull(), "loaded").otherwise("unreadable").alias("status"))


def note_new_files(spark: SparkSession, landing_dir: str, notes_dir: str, most: int | None = None) -> None:
    """Add the names of files that aren't noted yet to ``notes_dir``, at most ``most`` of them to a file of notes."""
    landed, noted = files_below(spark, landing_dir).withColumnRenamed("relative_path", "log_file_name"), path_exists(spark, notes_dir)
    if noted:
        landed = landed.join(spark.read.schema(NOTES).parquet(notes_dir), "log_file_name", "left_anti")
    if not noted or not landed.isEmpty():
        landed.write.mode("append").option("maxRecordsPerFile", str(most or 0)).parquet(notes_dir)


def with_documents(names: DataFrame, root: str) -> DataFrame:
    """The files ``names`` (log_file_name) below ``root`` with their whole text as ``document``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(root)
        held, size = [], 0
        for batch in batches:
            for name in batch["log_file_name"]:
                with store.open_input_stream(f"{base}/{name}") as file:
                    held.append((name, file.read()))
                size += len(held[-1][1])
                if size > HELD_BYTES:
                    yield pd.DataFrame(held, columns=["log_file_name", "document"])
                    held, size = [], 0
        yield pd.DataFrame(held, columns=["log_file_name", "document"])

    return names.mapInPandas(read, "log_file_name string, document binary").withColumn("document", F.col("document").cast("string"))


def start_json_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, poll: str = "1 minute") -> StreamingQuery:
    """Start (or resume) the load of all files below ``landing_dir``.  Files must be complete when they appear there."""
    notes_dir = f"{checkpoint_dir}/landed_files"
    note = lambda: note_new_files(spark, landing_dir, notes_dir, max_files_per_trigger)
    if path_exists(spark, f"{checkpoint_dir}/offsets") and not path_exists(spark, notes_dir):
        raise ValueError(f"the load at {checkpoint_dir} was begun without notes of landed files and can't be resumed; give it a new checkpoint and table")
    note()
    reader = spark.readStream.schema(NOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", "1")  # one file of notes
    # Notes are small, but the files that they name are not: every core gets its share of them.
    names = reader.parquet(notes_dir).repartition(4 * spark.sparkContext.defaultParallelism)
    writer = (log_rows(with_documents(names, landing_dir)).writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).partitionBy("status").outputMode("append"))
    if available_now:
        return writer.trigger(availableNow=True).start()
    query = writer.trigger(processingTime=poll).start()

    def keep_noting() -> None:
        try:
            while not query.awaitTermination(pd.Timedelta(poll).total_seconds()):
                note()
        finally:
            query.stop()  # a load that hears of no new files must not seem to go on

    threading.Thread(target=keep_noting, daemon=True).start()
    return query


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed log rows loaded so far."""
    return spark.read.parquet(table_dir).where("status = 'loaded'").select(*TYPED_COLUMNS)


def read_unreadable(spark: SparkSession, table_dir: str) -> DataFrame:
    """The files that couldn't be read, with reason and text."""
    return spark.read.parquet(table_dir).where("status = 'unreadable'").select("log_file_name", "reason", "document")
