"""One map layer of places, ways and trails, with their geometry as WKT for other map tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geo
from ..session import job_dir
from ..sources.documents import explode_array, get, parse
from ..tables import read_table
from .trails import _line_geo, _ordered_points

LAYER = ["layer", "item_id", "name", "wkt"]


def _from_table(items: DataFrame, layer: str, key: str) -> DataFrame:
    kind = F.upper(F.regexp_extract("coordinates", r"^\s*([A-Za-z]+)", 1))
    return items.select(F.lit(layer).alias("layer"), F.col(key).cast("string").alias("item_id"), "name",
                        geo.to_wkt(geo.from_wkt(F.col("coordinates")), kind).alias("wkt"))


def _from_geojson(files: DataFrame) -> DataFrame:
    """Every feature that has a geometry, named by its file and place in it."""
    features = explode_array(files.withColumn("v", parse(F.col("geojson"))), F.col("v"), ["file_name"], "$.features")
    shape = F.try_variant_get("elem", "$.geometry.coordinates", "variant")
    kind = get(F.col("elem"), "$.geometry.type")
    return features.where(kind.isNotNull()).select(
        F.lit("trail_file").alias("layer"), F.concat("file_name", F.lit("#"), F.col("position").cast("string")).alias("item_id"),
        get(F.col("elem"), "$.properties.Name").alias("name"), geo.to_wkt(geo.from_geojson_coordinates(F.to_json(shape), kind), F.upper(kind)).alias("wkt"))


def map_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All items with layer, item_id, name and wkt."""
    trails = _ordered_points(spark, sf_dir).select(F.lit("trail").alias("layer"), F.col("trail_name").alias("item_id"), F.col("trail_name").alias("name"),
                                                   geo.to_wkt(_line_geo(F.col("pts")), F.lit("LINESTRING")).alias("wkt"))
    return (_from_table(read_table(spark, sf_dir, "osm_places"), "place", "osm_id")
            .unionByName(_from_table(read_table(spark, sf_dir, "osm_ways"), "way", "way_id"))
            .unionByName(_from_geojson(read_table(spark, sf_dir, "trail_geojson"))).unionByName(trails))


def export_map_layer(layer: DataFrame, location: str) -> DataFrame:
    """Write a layer as Parquet, one folder per kind of item, and return it as stored."""
    layer.write.partitionBy("layer").parquet(location)
    return layer.sparkSession.read.parquet(location).select(*LAYER)


def map_layer_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return export_map_layer(map_layer(spark, sf_dir), job_dir(spark, "map_layer") + "/layer")
