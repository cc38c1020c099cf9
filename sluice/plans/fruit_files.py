"""Fruit lists that land in a folder: each is loaded all or nothing, and reported once it may be deleted.

The stored rows carry the path and modification time of their file, so the fruit table tells which files it
holds.  A load that is cut off before its files are deleted finds them stored the next time, and a new
file under an old name is loaded.  Files must be complete when they appear, and must not change later.

Nothing is deleted here.  The owner of the folder deletes the files that the report gives without a fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.table_store import StoredTable, path_exists
from ..session import job_dir
from ..sources.folders import path_below, read_records
from .staged_loads import FRUIT

FILE = ["relative_path", "modified"]
LANDED_SCHEMA = "relative_path string, modified bigint"
FRUIT_SCHEMA = f"{LANDED_SCHEMA}, fruit_id bigint, fruit_name string"


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Path below ``root`` and modification time, in microseconds (0 if empty), of every file there; none if there is no such folder."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], LANDED_SCHEMA)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    filled = files.select(path_below(root, F.col("_metadata.file_path")).alias("relative_path"), F.unix_micros("modificationTime").alias("modified"))
    # The reader lists empty files but gives no row for them.
    names = spark.createDataFrame([(f,) for f in files.inputFiles()], "path string").select(path_below(root, F.col("path")).alias("relative_path"))
    return names.join(filled, "relative_path", "left").select("relative_path", F.coalesce("modified", F.lit(0)).alias("modified"))


def _checked(records: DataFrame) -> DataFrame:
    """Typed fruit rows; ``fault`` says what is wrong with a record."""
    fruit_id = F.trim(F.get("fields", F.lit(1))).try_cast("bigint")
    n = F.size("fields")
    fault = F.when(n != 2, F.format_string("record %d has %d fields", "record_no", n)).when(
        fruit_id.isNull(), F.format_string("record %d has no whole number", "record_no"))
    return records.select("relative_path", "record_no", fruit_id.alias("fruit_id"), F.get("fields", F.lit(0)).alias("fruit_name"), fault.alias("fault"))


def load_fruit_files(spark: SparkSession, root: str, table: StoredTable) -> DataFrame:
    """Store the rows of all sound files below ``root`` that ``table`` doesn't hold yet.

    Returns one row per file there: relative_path, modified, records (rows stored from it) and fault, the first
    thing wrong with a file that was not stored.  A file without records is sound.
    """
    if not table.exists():
        table.truncate(spark.createDataFrame([], FRUIT_SCHEMA).schema)
    listed = job_dir(spark, "landed_fruit_files")
    landed_files(spark, root).write.parquet(listed)  # one listing for all steps: later files wait for the next load
    files = spark.read.parquet(listed)
    new = files.join(table.read().select(*FILE).distinct(), FILE, "left_anti")
    paths = sorted(r["relative_path"] for r in new.collect())  # names of new files only
    faults = spark.createDataFrame([], "relative_path string, fault string")
    if paths:
        rows = _checked(read_records(spark, root, paths, FRUIT))
        faults = rows.where("fault IS NOT NULL").groupBy("relative_path").agg(F.min_by("fault", "record_no").alias("fault"))
        sound = rows.join(faults.select("relative_path"), "relative_path", "left_anti").join(files, "relative_path")
        if not sound.isEmpty():
            table.append(sound.select(*FILE, "fruit_id", "fruit_name"))
    stored = table.read().groupBy(*FILE).agg(F.count(F.lit(1)).alias("records"))
    report = job_dir(spark, "fruit_file_report")
    (files.join(stored, FILE, "left").join(faults, "relative_path", "left")
     .select(*FILE, F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "fault").write.parquet(report))
    return spark.read.parquet(report)
