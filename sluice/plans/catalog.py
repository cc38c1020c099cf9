"""Sweatsuit catalog: images attached to products, size lists and upsell text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .staged_loads import (STAGE_URL, directory_listing, product_lines,
                           sweatband_coordination, sweatsuit_sizes)

#: The longest size list that is copied to every executor.
BROADCAST_BYTES = 8_000_000

UPSELL_FALLBACK = "Consider: White, Black or Grey Sweat Accessories"


def products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sweatsuits joined to their staged image, with a display name from the file name."""
    suits = read_table(spark, sf_dir, "sweatsuits")
    listing = directory_listing(read_table(spark, sf_dir, "stage_files"), STAGE_URL)
    joined = suits.join(listing, suits["file_name"] == listing["relative_path"])
    name = F.initcap(F.replace(F.replace(F.col("relative_path"), F.lit("_"), F.lit(" ")),
                               F.lit(".png"), F.lit("")))
    return joined.select(name.alias("product_name"), F.col("relative_path").alias("file_name"),
                         "color_or_style", "price", "file_url")


def sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sweatsuit_sizes(read_table(spark, sf_dir, "stage_files")).select("sizes_available").distinct()


def with_size_list(prods: DataFrame, available: DataFrame) -> DataFrame:
    """Every product with ``size_list``: the distinct sizes sorted as text and joined by ' | '.

    The list is one row.  It is broadcast only if its measured length allows.
    """
    length = available.agg(F.sum(F.octet_length("sizes_available") + 3)).first()[0] or 0
    text = available.agg(F.array_join(F.array_sort(F.collect_list("sizes_available")), " | ").alias("size_list"))
    return prods.join(F.broadcast(text) if length <= BROADCAST_BYTES else text.hint("shuffle_replicate_nl"))


def product_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    return products(spark, sf_dir)


def sweatsuit_size_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every product in every available size: a product of both lists, as long as they make it."""
    return products(spark, sf_dir).crossJoin(sizes(spark, sf_dir)).select(
        "product_name", "color_or_style", "price", "sizes_available")


def catalog_for_website(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One website row per product and upsell combination with sizes, link and upsell text."""
    stage = read_table(spark, sf_dir, "stage_files")
    upsell = read_table(spark, sf_dir, "upsell_mapping")
    coord = sweatband_coordination(stage).select("product_code", "has_matching_sweatsuit").distinct()
    lines = (product_lines(stage)
             .select("product_code", "headband_description", "wristband_description").distinct())
    prods = with_size_list(products(spark, sf_dir), sizes(spark, sf_dir))
    joined = (prods
              .join(upsell, prods["color_or_style"] == upsell["sweatsuit_color_or_style"], "left")
              .join(coord, coord["product_code"] == upsell["upsell_product_code"], "left")
              .join(lines, lines["product_code"] == coord["product_code"], "left"))
    desc = F.coalesce(F.concat(F.lit("Consider: "), F.col("headband_description"), F.lit(" & "),
                               F.col("wristband_description")), F.lit(UPSELL_FALLBACK))
    return joined.select("color_or_style", "price", prods["file_name"], "file_url", "size_list",
                         desc.alias("upsell_product_desc"))
