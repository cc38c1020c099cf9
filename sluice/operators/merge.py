"""MERGE as joins.

``WHEN NOT MATCHED THEN INSERT`` is an anti join of the source against the
target on the merge key plus an append; ``WHEN MATCHED THEN UPDATE`` is a left
semi join that marks matched target rows.  Keys compare with ``=``, so a key
with a NULL part never matches and such source rows are inserted on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_not_null(keys: list[str]) -> Column:
    c = F.lit(True)
    for k in keys:
        c = c & F.col(k).isNotNull()
    return c


def unmatched(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key matches no target row (NULL key parts never match)."""
    t = target.select(*keys).where(_all_not_null(keys)).distinct()
    return source.join(t, keys, "left_anti")


def merge_insert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Next target state: every target row plus each source row with an unseen key.

    Duplicates within the source are all inserted, as in a MERGE whose source is
    not deduplicated.
    """
    return target.unionByName(unmatched(source, target, keys))


def merge_update(target: DataFrame, source: DataFrame, target_keys: list[str],
                 source_keys: list[str], assignments: dict[str, Column]) -> DataFrame:
    """Next target state where rows matched by at least one source row take ``assignments``.

    A target row matched by several source rows is updated once; the row count
    never changes.
    """
    src = (source.select(*[F.col(s).alias(t) for s, t in zip(source_keys, target_keys)])
           .where(_all_not_null(target_keys)).distinct()
           .withColumn("_matched", F.lit(True)))
    joined = target.join(src, target_keys, "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(F.col("_matched"), assignments[c]).otherwise(F.col(c))
                       .cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
