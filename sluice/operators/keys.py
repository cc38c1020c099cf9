"""Surrogate keys: dense numbering in a given order, and sequences continued across loads.

Numbering rows 1..N in order with a global window would move every row into one
task.  Instead rows are range-partitioned on the ordering key and sorted within
partitions, each row takes its index inside its partition, and each partition
adds the number of rows of all earlier partitions.  The ranged data is
checkpointed once so that the counts and the indexes come from the same
partitioning, even if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_ROW_BITS = 33


def dense_keys(df: DataFrame, order: list[str | Column], key: str, start: int = 1,
               step: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start, start+step, ... to ``df`` following ``order`` (which should be unique)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    idx = F.col("_mid") - F.shiftleft(pid, _ROW_BITS)
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty partition: a bounded table, safe to broadcast.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                            .alias("_offset"))
    keyed = ranged.withColumn("_pid", pid).withColumn("_idx", idx).join(
        F.broadcast(offsets), "_pid")
    return keyed.withColumn(key, (F.lit(start) + F.lit(step) * (F.col("_offset") + F.col("_idx")))
                            .cast("bigint")).drop("_mid", "_pid", "_idx", "_offset")


def next_sequence_start(existing: DataFrame | None, key: str, start: int, step: int = 1) -> int:
    """Where a sequence continues: ``start`` for an empty table, else the last value plus ``step``."""
    if existing is None:
        return start
    last = existing.agg(F.max(key)).first()[0]
    return start if last is None else int(last) + step


def append_with_sequence(existing: DataFrame | None, new_rows: DataFrame, order: list[str],
                         key: str, start: int, step: int = 1) -> DataFrame:
    """Number ``new_rows`` from where the sequence left off in ``existing``."""
    first = next_sequence_start(existing, key, start, step)
    return dense_keys(new_rows, order, key, first, step)

