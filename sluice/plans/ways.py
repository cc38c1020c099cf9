"""Map ways: lengths, vertex counts and line-to-line distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions import geo
from ..functions.sphere import distances_from_line
from ..tables import read_table, spread


def _ways(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "osm_ways").withColumn("geo", geo.from_wkt(F.col("coordinates")))


def way_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ways(spark, sf_dir).select("way_id", geo.length(F.col("geo")).alias("length"))


def way_vertex_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ways(spark, sf_dir).select("way_id", geo.n_points(F.col("geo")).cast("bigint")
                                       .alias("num_of_nodes"))


def _lngs(g: Column) -> Column:
    return F.transform(g, lambda part: F.transform(part, lambda v: v.getField("lng")))


def _lats(g: Column) -> Column:
    return F.transform(g, lambda part: F.transform(part, lambda v: v.getField("lat")))


def distances_from(ways: DataFrame, chosen: DataFrame) -> DataFrame:
    """Least great-circle distance from the single way in ``chosen`` to every other way.

    The chosen way is one row.  It goes to each Python worker once, with the function that measures
    the other ways in Arrow batches where they lie.
    """
    line = chosen.select("way_id", _lngs(F.col("geo")).alias("lngs"), _lats(F.col("geo")).alias("lats")).first()
    if line is None:
        return ways.limit(0).select(F.col("way_id").alias("id_1"), F.col("way_id").alias("id_2"), F.lit(None).cast("double").alias("distance"))
    distance = F.pandas_udf(distances_from_line(line["lngs"], line["lats"]), DoubleType())
    return ways.where(F.col("way_id") != line["way_id"]).select(
        F.lit(line["way_id"]).cast("bigint").alias("id_1"), F.col("way_id").alias("id_2"),
        distance(_lngs(F.col("geo")), _lats(F.col("geo"))).alias("distance"))


def way_distances_from_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances from the way with the smallest id to every other way.

    The geometry work is heavy per row, so a table read as few splits is spread
    over the cores first.
    """
    ways = _ways(spark, sf_dir)
    first = ways.orderBy("way_id").limit(1)
    return distances_from(spread(ways), first)


WAY_VERTEX_COUNTS_SQL = r"""
SELECT way_id, len(regexp_extract_all(coordinates, '-?[0-9.eE+-]+\s+-?[0-9.eE+-]+'))::BIGINT AS num_of_nodes
FROM osm_ways
"""

REFERENCE_SQL = {"way_vertex_counts": WAY_VERTEX_COUNTS_SQL}
