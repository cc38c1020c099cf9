"""A stored table of trail points with their distance to the cafe, refreshed as files arrive.

This is a materialized view over a growing folder of Parquet point files: the
derivation is row-wise, so each new file is transformed once and appended by the
exactly-once file sink; rows already stored are never recomputed and a restart
resumes from the checkpoint without duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.trails import point_distances

POINT_SCHEMA = ("sequence_1 bigint, trail_name string, latitude double, longitude double, "
                "sequence_2 bigint, elevation double")


def start_refresh(spark: SparkSession, points_dir: str, table_dir: str, checkpoint_dir: str,
                  available_now: bool = True, poll: str = "10 minutes") -> StreamingQuery:
    points = spark.readStream.schema(POINT_SCHEMA).parquet(points_dir)
    writer = (point_distances(points).writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
    return writer.start()


def read_table_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
