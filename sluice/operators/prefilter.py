"""Tell rows that may have a partner in another table from those that surely have none, before any of them is shuffled.

The keys of the other table set two bits each in a table of at most a million words (a Bloom filter), which every
task gets whole, however many keys there are.  Only rows whose bits are set need the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def _place(keys: list[str]) -> tuple[Column, Column]:
    """Word of a key, and its two bits there."""
    spot = F.xxhash64(*keys)
    bit = lambda shift: f"shiftleft(1L, CAST(shiftright(xxhash64({', '.join(keys)}), {shift}) & 63 AS INT))"
    return spot.bitwiseAND(F.lit(WORDS - 1)), F.expr(f"{bit(24)} | {bit(32)}")


def parted(rows: DataFrame, others: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``keys`` surely aren't in ``others``, and the rest: those that are there and a few more."""
    word, bits = _place(keys)
    table = others.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    marked = rows.withColumns({"_word": word, "_own": bits}).join(F.broadcast(table), "_word", "left")
    maybe = F.coalesce(F.col("_bits").bitwiseAND(F.col("_own")) == F.col("_own"), F.lit(False))
    return marked.where(~maybe).select(rows.columns), marked.where(maybe).select(rows.columns)


def without(rows: DataFrame, going: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` aren't in ``going``, like a left anti join that shuffles little more than the rows that go.

    Both tables are read twice, so they should be stored.
    """
    staying, rest = parted(rows, going, keys)
    return staying.union(rest.join(going, keys, "left_anti").select(rows.columns))
