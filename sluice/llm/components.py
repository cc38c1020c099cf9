"""Connected components of a graph held in tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links (a long, b long) the smallest node it can reach: node, component.

    Alternates two steps until the links stand still: every node hands its larger neighbours
    to its smallest neighbour, then its smaller ones.  Both keep what is connected connected
    and end in stars around the smallest nodes, after about as many passes as the logarithm
    of the longest path.  Each pass is written below the checkpoint folder, so a lost executor
    costs one pass at most.
    """
    spark, root = links.sparkSession, job_dir(links.sparkSession, "components")
    mark = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct() \
        .write.parquet(f"{root}/0")
    links, step = spark.read.parquet(f"{root}/0"), 0
    before, now = None, mark(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(small, "a")
        step += 1
        (joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
         .union(small.select("a", F.col("m").alias("b"))).distinct().write.parquet(f"{root}/{step}"))
        links = spark.read.parquet(f"{root}/{step}")
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
