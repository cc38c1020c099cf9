"""The address location table rebuilt so that one equi join on its key finds every address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ip import int_to_ip, ip_join_key
from ..operators.table_store import StoredTable
from ..session import job_dir
from ..tables import read_table

PLACE = ["city", "region", "country", "timezone"]
BLOCK = 65536  # addresses that share a join key


def keyed_ranges(ranges: DataFrame) -> DataFrame:
    """Unbroken runs of addresses of each place, cut at every change of the join key.

    Ranges of one place that touch or overlap become one; those of different places stay apart.  A range
    that ends before it starts holds no address.  Ranges are cut before they are merged, so a group
    is one place in one block: at most 65,536 different starts, however many ranges the place has.
    """
    first, last = F.col("start_ip_int"), F.col("end_ip_int")
    cut = (ranges.where(first <= last)
           .select(*PLACE, first.alias("first"), last.alias("last"), F.explode(F.sequence(ip_join_key(first), ip_join_key(last))).alias("join_key")))
    low = F.col("join_key") * BLOCK
    pieces = (cut.select(*PLACE, "join_key", F.greatest("first", low).alias("first"), F.least("last", low + BLOCK - 1).alias("last"))
              .groupBy(*PLACE, "join_key", "first").agg(F.max("last").alias("last")))
    block = Window.partitionBy(*PLACE, "join_key").orderBy("first")
    reached = F.max("last").over(block.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("opens", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    runs = (starts.withColumn("run", F.sum("opens").over(block)).groupBy(*PLACE, "join_key", "run")
            .agg(F.min("first").alias("start_ip_int"), F.max("last").alias("end_ip_int")))
    return runs.select(int_to_ip(F.col("start_ip_int")).alias("start_ip"), int_to_ip(F.col("end_ip_int")).alias("end_ip"),
                       "start_ip_int", "end_ip_int", "join_key", *PLACE)


def rebuild_ip_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rebuilt lookup table and return it as read back."""
    table = StoredTable(spark, job_dir(spark, "ip_lookup"))
    table.write(keyed_ranges(read_table(spark, sf_dir, "ip_locations")))
    return table.read()


# Merges each place's ranges first and cuts them afterwards, the other way round than the job.
KEYED_RANGES_SQL = """
WITH marked AS (
  SELECT *, max(end_ip_int) OVER (PARTITION BY city, region, country, timezone ORDER BY start_ip_int, end_ip_int
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM ip_locations WHERE start_ip_int <= end_ip_int),
numbered AS (
  SELECT *, count(*) FILTER (reached IS NULL OR start_ip_int > reached + 1) OVER (
    PARTITION BY city, region, country, timezone ORDER BY start_ip_int, end_ip_int ROWS UNBOUNDED PRECEDING) AS run
  FROM marked),
runs AS (
  SELECT city, region, country, timezone, min(start_ip_int) AS first, max(end_ip_int) AS last
  FROM numbered GROUP BY city, region, country, timezone, run),
cut AS (
  SELECT *, unnest(range(first // 65536, last // 65536 + 1)) AS join_key FROM runs),
bounds AS (
  SELECT greatest(first, join_key * 65536) AS a, least(last, join_key * 65536 + 65535) AS b, * FROM cut)
SELECT concat_ws('.', a // 16777216, a // 65536 % 256, a // 256 % 256, a % 256) AS start_ip,
       concat_ws('.', b // 16777216, b // 65536 % 256, b // 256 % 256, b % 256) AS end_ip,
       a AS start_ip_int, b AS end_ip_int, join_key, city, region, country, timezone
FROM bounds
"""

REFERENCE_SQL = {"rebuild_ip_lookup": KEYED_RANGES_SQL}
