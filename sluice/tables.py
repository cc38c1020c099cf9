"""Reading the input tables: one Parquet dataset per table name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    A table stored as a few large row groups is read by a few tasks; when heavy
    per-row work follows (document parsing, address lookups), spreading it first
    uses every core.  Large tables already have enough splits and pass unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_spread(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """:func:`read_table` followed by :func:`spread`."""
    return spread(read_table(spark, base_dir, name))
