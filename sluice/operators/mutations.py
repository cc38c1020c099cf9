"""Table mutations as functions from one table state to the next.

Each function returns the complete next state as a lazy DataFrame; callers
commit it as a new version of a stored table, so the state being read is never
overwritten.  All assignments of one update see the old row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def update_where(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e [WHERE p]``: rows where ``p`` is true take the new values."""
    cols = []
    for f in df.columns:
        if f in assignments:
            new = assignments[f]
            val = new if where is None else F.when(F.coalesce(where, F.lit(False)), new).otherwise(F.col(f))
            cols.append(val.cast(df.schema[f].dataType).alias(f))
        else:
            cols.append(F.col(f))
    return df.select(*cols)


def update_chain(df: DataFrame, steps: list[tuple[dict[str, Column], Column | None]]) -> DataFrame:
    """Several updates applied in order, planned as one projection chain."""
    for assignments, where in steps:
        df = update_where(df, assignments, where)
    return df


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: removes rows where ``p`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: str, default: Column | None = None) -> DataFrame:
    """``ALTER TABLE ADD COLUMN``: existing rows get the default, or NULL."""
    value = default if default is not None else F.lit(None)
    return df.withColumn(name, value.cast(dtype))


def insert_rows(df: DataFrame, new_rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``INSERT INTO t (cols) ...``: omitted columns take their default or NULL."""
    defaults = defaults or {}
    cols = []
    for f in df.schema.fields:
        if f.name in new_rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.unionByName(new_rows.select(*cols))


@dataclass(frozen=True)
class Rule:
    """A declared-schema rule: a name and a predicate that conforming rows satisfy."""

    reason: str
    ok: Column


def first_failed_rule(rules: list[Rule]) -> Column:
    """The reason of the first rule a row breaks, or NULL when it meets them all."""
    expr = None
    for r in reversed(rules):
        broken = ~F.coalesce(r.ok, F.lit(False))
        expr = F.when(broken, F.lit(r.reason)) if expr is None else F.when(broken, F.lit(r.reason)).otherwise(expr)
    return expr


def max_length_rule(col: str, n: int) -> Rule:
    """Text of at most ``n`` characters; NULL conforms."""
    return Rule(f"{col} longer than {n} characters", F.col(col).isNull() | (F.length(col) <= n))


def not_null_rule(col: str) -> Rule:
    return Rule(f"{col} is null", F.col(col).isNotNull())


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a declared schema by name; values that do not convert raise (ANSI casts)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class DuplicateKeys(RuntimeError):
    """An enforced unique constraint found duplicate keys."""


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring in more than one row, with their count and whether those rows are identical.

    Rows with a NULL key part are never duplicates of each other.  Partial
    aggregation collapses a hot key before the shuffle.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    return (nonnull.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .where(F.col("occurrences") > 1)
            .select(*keys, "occurrences", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def enforce_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeys` when any non-null key occurs twice."""
    dup = duplicate_keys(df, keys).limit(1).count()
    if dup:
        raise DuplicateKeys(f"duplicate values of {keys}")
