"""Broken references of the sweatsuit catalog, which would drop a product from the website or leave it the default text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .staged_loads import STAGE_URL, directory_listing, product_lines, sweatband_coordination

IMAGE_ENDING = "_sweatsuit.png"


def _loose(text: Column) -> Column:
    return F.lower(F.trim(text))


def _missing(rows: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows whose ``key`` is NULL or no ``other_key``; the other side shrinks to its distinct keys first."""
    return rows.join(other.select(F.col(other_key).alias(key)).distinct(), key, "left_anti")


def broken_links(suits: DataFrame, upsell: DataFrame, listing: DataFrame, lines: DataFrame, coordination: DataFrame) -> DataFrame:
    """One row (issue, item, suggestion) per broken reference.

    'no image' names a style without a listed image, 'unused image' a sweatsuit image without a style,
    'unknown style' an upsell entry for no style, 'no product line' and 'no coordination' an upsell product
    that the loaded files lack.  An unknown style comes with the one style that differs from it only in
    letter case and outer spaces, if there is exactly one.
    """
    images = listing.where(F.col("relative_path").endswith(IMAGE_ENDING))
    found = {
        "no image": _missing(suits, "file_name", listing, "relative_path").select(F.col("color_or_style").alias("item")),
        "unused image": _missing(images, "relative_path", suits, "file_name").select(F.col("relative_path").alias("item")),
        "unknown style": _missing(upsell, "sweatsuit_color_or_style", suits, "color_or_style").select(F.col("sweatsuit_color_or_style").alias("item")),
        "no product line": _missing(upsell, "upsell_product_code", lines, "product_code").select(F.col("upsell_product_code").alias("item")),
        "no coordination": _missing(upsell, "upsell_product_code", coordination, "product_code").select(F.col("upsell_product_code").alias("item")),
    }
    issues = None
    for issue, items in found.items():
        part = items.distinct().select(F.lit(issue).alias("issue"), "item")
        issues = part if issues is None else issues.unionAll(part)
    alike = (suits.groupBy(_loose(F.col("color_or_style")).alias("loose"))
             .agg(F.min("color_or_style").alias("suggestion"), F.max("color_or_style").alias("last"))
             .where(F.col("suggestion") == F.col("last")).drop("last"))
    wanted = F.when(F.col("issue") == "unknown style", _loose(F.col("item")))
    return issues.withColumn("loose", wanted).join(alike, "loose", "left").select("issue", "item", "suggestion")


def catalog_broken_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    stage = read_table(spark, sf_dir, "stage_files")
    return broken_links(read_table(spark, sf_dir, "sweatsuits"), read_table(spark, sf_dir, "upsell_mapping"),
                        directory_listing(stage, STAGE_URL), product_lines(stage), sweatband_coordination(stage))
