"""Files read in place with row lineage, like an external table over a folder.

Each call lists the folder again, so files added since the last call are seen.
Every row carries the file it came from and its one-based position in that
file, from Spark's hidden ``_metadata`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_with_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the Parquet files below ``path`` plus ``file_name`` and ``file_row_number`` (from 1)."""
    df = spark.read.option("recursiveFileLookup", "true").parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias("file_name"),
                     (F.col("_metadata.row_index") + 1).alias("file_row_number"))


def rows_per_file(df: DataFrame) -> DataFrame:
    """Record count of each file of a lineage-tagged read."""
    return df.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def point_extents(spark: SparkSession, path: str, keys: list[str], number: str, x: str, y: str) -> DataFrame:
    """What each Parquet file of points below ``path`` covers, read in place: the file, ``keys``, points, numbers and bounds.

    ``number`` names the column with point numbers, ``x`` and ``y`` those with longitude and latitude.
    Searches can pass the result to :func:`read_near` and leave out files that lie elsewhere.
    """
    rows = read_parquet_with_lineage(spark, path)
    return rows.groupBy(F.col("file_name").alias("my_filename"), *keys).agg(
        F.count(F.lit(1)).alias("points"), F.min(number).alias("first_point_id"), F.max(number).alias("last_point_id"),
        F.min(x).alias("min_eastwest"), F.max(x).alias("max_eastwest"), F.min(y).alias("min_northsouth"), F.max(y).alias("max_northsouth"))


def read_near(spark: SparkSession, extents: DataFrame, min_x: float, max_x: float, min_y: float, max_y: float) -> DataFrame | None:
    """Rows of the files whose bounds touch a box, or None where there are none.  No other file is opened."""
    touching = extents.where((F.col("max_eastwest") >= min_x) & (F.col("min_eastwest") <= max_x)
                             & (F.col("max_northsouth") >= min_y) & (F.col("min_northsouth") <= max_y))
    names = [r[0] for r in touching.select(F.url_decode(F.replace("my_filename", F.lit("+"), F.lit("%2B")))).distinct().collect()]
    return spark.read.parquet(*names) if names else None
