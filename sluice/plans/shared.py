"""Queries over the shared TPC-H dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table


def nation_region_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regions with their nation count and nation names, sorted and comma separated."""
    nation = read_table(spark, sf_dir, "nation")
    region = read_table(spark, sf_dir, "region")
    joined = nation.join(region, nation["n_regionkey"] == region["r_regionkey"])
    return (joined.groupBy("r_name")
            .agg(F.count(F.lit(1)).alias("nations"),
                 F.array_join(F.array_sort(F.collect_list("n_name")), ", ").alias("nation_names")))


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct market segments with their customer counts, largest first."""
    customer = read_table(spark, sf_dir, "customer")
    return (customer.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("c_mktsegment").asc_nulls_last()))


SEGMENT_COUNTS_SQL = """
SELECT c_mktsegment, count(*)::BIGINT AS customers
FROM customer GROUP BY c_mktsegment
"""

REGION_NATION_LISTS_SQL = """
SELECT r_name, count(*)::BIGINT AS nations, string_agg(n_name, ', ' ORDER BY n_name) AS nation_names
FROM nation JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
"""

REFERENCE_SQL = {
    "customer_segments": SEGMENT_COUNTS_SQL,
    "nation_region_names": REGION_NATION_LISTS_SQL,
}
