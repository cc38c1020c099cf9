"""Point-in-interval joins rewritten as equi joins.

Spark plans ``a.x BETWEEN b.lo AND b.hi`` as a nested-loop join.  Here each
interval is copied into every fixed-width bucket it touches and the points join
on their bucket, so the join is a hash or sort-merge equi join with the BETWEEN
left as a residual filter.  Intervals wider than ``max_fine_buckets`` buckets go
through a second, coarser bucketing so that no interval explodes into many rows.
Bounds are inclusive and overlapping intervals each give a row.

The interval side is broadcast only after its exploded row count has been
measured to be under ``broadcast_max_rows``; otherwise both sides shuffle on the
bucket and adaptive execution splits skewed buckets (a hot address sits in one
bucket).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINE_BITS = 16
COARSE_BITS = 24


def _explode(ranges: DataFrame, lo: str, hi: str, bits: int) -> DataFrame:
    return ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))))


def range_join(points: DataFrame, point_col: str, ranges: DataFrame, lo: str, hi: str,
               how: str = "inner", max_fine_buckets: int = 64,
               broadcast_max_rows: int = 500_000) -> DataFrame:
    """Join each point row to every range row with ``lo <= point <= hi``.

    ``how`` is ``inner`` or ``left`` (points without a range keep NULL range
    columns).  Column names of the two sides must not collide.  The default
    broadcast limit of 500,000 exploded rows keeps the broadcast table to tens of
    megabytes for location-style rows.
    """
    span = F.shiftright(F.col(hi), FINE_BITS) - F.shiftright(F.col(lo), FINE_BITS) + 1
    valid = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    fine = valid.where(span <= max_fine_buckets)
    coarse = valid.where(span > max_fine_buckets)

    # Measure the dimension side once: exploded row counts decide broadcasting and
    # whether a coarse pass is needed at all.
    stats = valid.agg(
        F.sum(F.when(span <= max_fine_buckets, span).otherwise(0)).alias("fine_rows"),
        F.sum(F.when(span > max_fine_buckets,
                     F.shiftright(F.col(hi), COARSE_BITS) - F.shiftright(F.col(lo), COARSE_BITS) + 1)
              .otherwise(0)).alias("coarse_rows"),
    ).first()
    fine_rows = int(stats["fine_rows"] or 0)
    coarse_rows = int(stats["coarse_rows"] or 0)

    def join_level(points: DataFrame, rng: DataFrame, bits: int, n_rows: int, kind: str) -> DataFrame:
        exploded = _explode(rng, lo, hi, bits)
        if n_rows <= broadcast_max_rows:
            exploded = F.broadcast(exploded)
        p = points.withColumn("_bucket", F.shiftright(F.col(point_col), bits))
        cond = ((p["_bucket"] == exploded["_bucket"])
                & (p[point_col] >= exploded[lo]) & (p[point_col] <= exploded[hi]))
        joined = p.join(exploded, cond, kind).drop(p["_bucket"])
        return joined.drop(exploded["_bucket"]) if kind == "inner" else joined

    def both_levels(points: DataFrame) -> DataFrame:
        """Every point looks up its fine and its coarse bucket in one join, so the points are read once."""
        key = lambda column, bits, level: F.shiftright(F.col(column), bits) * 2 + level
        rng = reduce(DataFrame.unionByName, [
            r.withColumn("_bucket", F.explode(F.transform(F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits)), lambda b: b * 2 + level)))
            for r, bits, level in ((fine, FINE_BITS, 0), (coarse, COARSE_BITS, 1))])
        if fine_rows + coarse_rows <= broadcast_max_rows:
            rng = F.broadcast(rng)
        keyed = points.withColumn("_bucket", F.explode(F.array(key(point_col, FINE_BITS, 0), key(point_col, COARSE_BITS, 1))))
        return keyed.join(rng, "_bucket").where(F.col(point_col).between(F.col(lo), F.col(hi))).drop("_bucket")

    levels = [(fine, FINE_BITS, fine_rows)] + ([(coarse, COARSE_BITS, coarse_rows)] if coarse_rows else [])
    matched = [both_levels(points)] if coarse_rows else [join_level(points, *levels[0], "inner")]
    if how == "left":
        # Points with no range (including NULL points) keep one row with NULL range columns.
        for level in levels:
            points = join_level(points, *level, "left_anti")
        matched.append(points.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in ranges.schema.fields]))
    elif how != "inner":
        raise ValueError(f"unsupported join type {how}")
    return reduce(DataFrame.unionByName, matched)
