"""Fruit demand per day, read from the free ingredient text of smoothie orders.

A fruit's name may have several words, and one name may begin another.  Reading goes from left to
right and takes the longest name whose words come next.  Every place of a text looks its next one,
two, three ... words up among the names in an equi join, so neither side needs to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .staged_loads import fruit_options


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), F.lit(0))


def listed_items(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The items of each distinct text: text, item, listed (whether it is one of ``names``) and portions.

    ``texts`` has the column text, ``names`` the column name.  A word that begins no name is an item of its own.
    """
    phrases = names.select(_words(F.col("name")).alias("words")).where(F.size("words") > 0).distinct()
    known = phrases.select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("n"))
    longest = known.agg(F.coalesce(F.max("n"), F.lit(1)).alias("most"))  # one row
    words = texts.where("text IS NOT NULL").distinct().withColumn("words", _words(F.col("text"))).where(F.size("words") > 0)
    places = words.join(F.broadcast(longest)).select("text", "words", "most", F.posexplode("words").alias("at", "word"))
    ahead = places.select("text", "at", "word", F.explode(F.sequence(F.lit(1), F.least("most", F.size("words") - F.col("at")))).alias("n"), "words")
    tried = ahead.select("text", "at", "word", "n", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("phrase"))
    best = (tried.join(known.withColumn("listed", F.lit(True)), ["phrase", "n"], "left").groupBy("text", "at")
            .agg(F.max(F.when(F.col("listed"), F.struct("n", "phrase"))).alias("found"), F.first("word").alias("word")))
    step = F.struct("at", F.coalesce("found.n", F.lit(1)).alias("n"), F.coalesce("found.phrase", "word").alias("item"), F.col("found").isNotNull().alias("listed"))
    ways = best.groupBy("text").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    # A place counts when reading gets there, not when an item before it covers it.
    reached = F.aggregate("steps", F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts")), lambda held, s: F.when(
        s["at"] == held["next"], F.struct((s["at"] + s["n"]).alias("next"), F.concat(held["starts"], F.array(s["at"])).alias("starts"))).otherwise(held))["starts"]
    return (ways.withColumn("s", F.explode(F.transform(reached, lambda at: F.get("steps", at)))).groupBy("text", "s.item", "s.listed")
            .agg(F.count(F.lit(1)).alias("portions")))


def fruit_demand(orders: DataFrame, names: DataFrame) -> DataFrame:
    """Portions of each item per order date, all and those of orders not yet filled; equal orders count once."""
    open_order = F.when(F.coalesce("order_filled", F.lit(False)), 0).otherwise(1)
    counted = (orders.distinct().groupBy(F.to_date("order_ts").alias("order_date"), F.col("ingredients").alias("text"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum(open_order).alias("open_orders")))
    items = listed_items(orders.select(F.col("ingredients").alias("text")), names)
    return counted.join(items, "text").groupBy("order_date", "item", "listed").agg(
        F.sum(F.col("orders") * F.col("portions")).alias("portions"), F.sum(F.col("open_orders") * F.col("portions")).alias("open_portions"))


def daily_fruit_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portions ordered per day of every listed fruit and of every other word."""
    names = fruit_options(read_table(spark, sf_dir, "stage_files")).select(F.col("fruit_name").alias("name"))
    return fruit_demand(read_table(spark, sf_dir, "smoothie_orders"), names)


def combinations(orders: DataFrame, names: DataFrame) -> DataFrame:
    """Every two or three fruits ordered together: fruits, baskets, share of all baskets, and lift.

    A basket is an order that names a fruit; equal orders count once.  Lift compares the share with what
    chance would give fruits that are ordered independently.  Orders shrink to one row per different set
    of fruits before sets are taken apart.
    """
    counted = orders.distinct().groupBy(F.col("ingredients").alias("text")).agg(F.count(F.lit(1)).alias("baskets"))
    named = listed_items(orders.select(F.col("ingredients").alias("text")), names).where("listed")
    sets = named.groupBy("text").agg(F.array_sort(F.collect_set("item")).alias("items"))
    baskets = counted.join(sets, "text").groupBy("items").agg(F.sum("baskets").alias("baskets"))
    total = baskets.agg(F.sum("baskets").alias("total"))  # one row
    after = lambda item: F.filter("items", lambda other: other > F.col(item))
    pairs = (baskets.withColumn("a", F.explode("items")).withColumn("items", after("a"))
             .withColumn("b", F.explode("items")).withColumn("items", after("b")))
    together = F.concat(F.array(F.array("a", "b")), F.transform("items", lambda c: F.array(F.col("a"), F.col("b"), c)))
    joint = pairs.select("baskets", F.explode(together).alias("items")).groupBy("items").agg(F.sum("baskets").alias("baskets"))
    single = baskets.select("baskets", F.explode("items").alias("item")).groupBy("item").agg(F.sum("baskets").alias("alone"))
    shares = (joint.withColumn("item", F.explode("items")).join(single, "item").join(F.broadcast(total))
              .groupBy("items", "baskets", "total").agg(F.product(F.col("alone") / F.col("total")).alias("chance")))
    share = F.col("baskets") / F.col("total")
    return shares.select(F.array_join("items", " + ").alias("fruits"), "baskets", share.alias("share"), (share / F.col("chance")).alias("lift"))


def fruit_combinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which fruits are ordered together more often than chance."""
    names = fruit_options(read_table(spark, sf_dir, "stage_files")).select(F.col("fruit_name").alias("name"))
    return combinations(read_table(spark, sf_dir, "smoothie_orders"), names)
