"""Delimited files in a folder, loaded once each, in the format of their subfolder.

Spark's text reader splits large files at any record separator.  Records keep their number in the
file all the same: each split numbers its own, and a table of one row per split tells how many came
before.  The loaded table is its own ledger: a file with rows in it is never read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.table_store import StoredTable
from ..session import job_dir
from .staged import DelimitedFormat, field_texts

LOADED_SCHEMA = "relative_path string, record_no bigint, fields array<string>"


def path_below(root: str, file_path: Column) -> Column:
    """The part of a file's path below the folder ``root``, with percent-encoded characters decoded."""
    folder = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    whole = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(whole, F.locate(folder, whole) + len(folder))


def open_store(root: str):
    """The file system that holds ``root``, for use within tasks, and the folder's path there."""
    from pyarrow.fs import FileSystem, LocalFileSystem
    if "://" not in root:
        return LocalFileSystem(), root.removeprefix("file:").rstrip("/")
    store, base = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    return store, base.rstrip("/")


def _hidden(name: str) -> bool:
    """Whether Spark's readers pass over a file or folder of this name, as over one that is still being written."""
    return name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_")


def files_below(spark: SparkSession, root: str) -> DataFrame:
    """``relative_path`` of every file below ``root`` that isn't empty; contents aren't read.

    Tasks list the folders, one level after the other, so the driver never holds the names.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSelector, FileType
        store, base = open_store(root)
        for batch in batches:
            for folder in batch["relative_path"]:
                found = store.get_file_info(FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pd.DataFrame([(f"{folder}/{e.base_name}".lstrip("/"), e.type == FileType.Directory) for e in found
                                    if not _hidden(e.base_name) and (e.type == FileType.Directory or e.size)], columns=["relative_path", "is_folder"])

    folders, files = spark.createDataFrame([("",)], "relative_path string"), []
    while not files or not folders.isEmpty():
        spread = folders.repartition(spark.sparkContext.defaultParallelism)
        level = spread.mapInPandas(entries, "relative_path string, is_folder boolean").localCheckpoint()
        folders = level.where("is_folder").select("relative_path")
        files.append(level.where("NOT is_folder").select("relative_path"))
    return reduce(DataFrame.union, files)


def read_records(spark: SparkSession, root: str, paths: list[str], fmt: DelimitedFormat) -> DataFrame:
    """Records of the files ``paths`` below ``root``: relative_path, record_no and fields.

    ``record_no`` counts from 1 over the records that are left once header and empty records are gone.
    Headers must lie within the first split of a file.
    """
    text = spark.read.option("lineSep", fmt.record_sep).text([f"{root.rstrip('/')}/{p}" for p in paths])
    record = F.col("value")
    if fmt.strip_line_breaks:
        record = F.regexp_replace(record, "[\r\n]", "")
    if fmt.trim:
        record = F.trim(record)
    staged = job_dir(spark, "folder_records")
    # Written once, so that all steps see the same splits in the same order.
    (text.select(path_below(root, F.col("_metadata.file_path")).alias("relative_path"), F.col("_metadata.file_block_start").alias("split"),
                 F.monotonically_increasing_id().alias("place"), record.alias("record")).write.parquet(staged))
    # No split is larger than what one task reads.
    within = Window.partitionBy("relative_path", "split").orderBy("place")
    rows = spark.read.parquet(staged).withColumn("raw_no", F.row_number().over(within))
    rows = rows.where((F.col("split") > 0) | (F.col("raw_no") > fmt.skip_header))
    if fmt.drop_empty:
        rows = rows.where("record <> ''")
    rows = rows.withColumn("own_no", F.row_number().over(within))
    sizes = rows.groupBy("relative_path", "split").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("relative_path").orderBy("split")) - F.col("n")
    return rows.join(sizes.select("relative_path", "split", earlier.alias("before")), ["relative_path", "split"]).select(
        "relative_path", (F.col("before") + F.col("own_no")).cast("bigint").alias("record_no"), field_texts(F.col("record"), fmt).alias("fields"))


def load_folder(spark: SparkSession, root: str, formats: dict[str, DelimitedFormat], table: StoredTable) -> int:
    """Append the records of all files that ``table`` doesn't hold yet; returns the number of files read.

    ``formats`` maps the name of a subfolder, at any depth, to the format of its files.  Other files are left
    alone.  All new records are committed as one segment, so a load that is cut off leaves nothing behind.
    """
    known = table.read(LOADED_SCHEMA).select("relative_path").distinct() if table.exists() else spark.createDataFrame([], "relative_path string")
    new = [r[0] for r in files_below(spark, root).join(known, "relative_path", "left_anti").collect()]  # names of new files only
    loaded = None
    count = 0
    for folder, fmt in formats.items():
        paths = sorted(p for p in new if f"/{folder}/" in f"/{p}")
        if paths:
            part = read_records(spark, root, paths, fmt)
            loaded, count = part if loaded is None else loaded.unionByName(part), count + len(paths)
    if loaded is not None and not loaded.isEmpty():
        table.append(loaded)
    elif not table.exists():
        table.truncate(spark.createDataFrame([], LOADED_SCHEMA).schema)
    return count
