"""Turns of conversations in order, each with its depth and a key for all turns up to it.

A window over each conversation would put a very long one into one task.  Instead rows are
range-partitioned by conversation and turn, every partition numbers its own rows, and a table of
one row per partition tells where a conversation goes on that began in an earlier one.

The key of the first d turns is the sum of (hash of turn i) * BASE ** i in 64-bit arithmetic, for
two hashes and two bases.  Such sums can be continued: two stretches of a conversation, keyed apart,
give the key of the whole.  Two different beginnings share a key with a chance of 2 ** -128.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import job_dir

#: Odd numbers, so that no power of them loses bits.
BASES = {"key_a": 0x9E3779B97F4A7C15, "key_b": 0xC2B2AE3D27D4EB4F}
_WRAP = 1 << 64


def _signed(x: int) -> int:
    return x - _WRAP if x >= _WRAP >> 1 else x


def _uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


class _Powers:
    """Powers of a base, computed as far as they are needed."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def __getitem__(self, exponents: np.ndarray) -> np.ndarray:
        most = int(exponents.max(initial=0))
        if most >= len(self.known):
            self.known = np.append(np.uint64(1), np.multiply.accumulate(np.full(2 * most, self.base)))
        return self.known[exponents]


def _replaced(batch: pa.RecordBatch, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    arrays = {name: batch.column(name) for name in batch.schema.names} | {
        name: pa.array(values.view(np.int64) if values.dtype == np.uint64 else values) for name, values in columns.items()}
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth, keys and characters so far of each row, counted from the partition's first row of its conversation."""
    part, powers = TaskContext.get().partitionId(), {name: _Powers(base) for name, base in BASES.items()}
    last, held = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, at = batch.column("conv_id").to_numpy(), np.arange(batch.num_rows)
        new = np.append(conv[0] != last, conv[1:] != conv[:-1])
        first = np.maximum.accumulate(np.where(new, at, 0))
        goes_on = ~np.logical_or.accumulate(new)
        depth = at - first + 1 + np.where(goes_on, held.get("depth", 0), 0)
        terms = {"chars": batch.column("n_chars").to_numpy().astype(np.int64)} | {
            name: _uint64(batch.column(name)) * powers[name][depth] for name in BASES}
        columns = {"depth": depth}
        for name, term in terms.items():
            total = np.cumsum(term, dtype=term.dtype)
            columns[name] = total - (total - term)[first] + np.where(goes_on, held.get(name, term.dtype.type(0)), term.dtype.type(0))
        last, held = conv[-1], {name: values[-1] for name, values in columns.items()}
        yield _replaced(batch, columns | {"part": np.full(batch.num_rows, part)})


def _continued(a: dict, b: dict) -> dict:
    """Depth, keys and characters of a stretch ``b`` that follows ``a``."""
    keys = {name: _signed((a[name] + pow(base, a["depth"], _WRAP) * b[name]) % _WRAP) for name, base in BASES.items()}
    return keys | {"conv_id": b["conv_id"], "depth": a["depth"] + b["depth"], "chars": a["chars"] + b["chars"]}


def _after(earlier: dict[int, dict]):
    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, conv = batch.column("part").to_numpy(), batch.column("conv_id").to_numpy()
            columns = {name: batch.column(name).to_numpy().copy() for name in ("depth", "chars")} | {
                name: _uint64(batch.column(name)).copy() for name in BASES}
            for number in np.intersect1d(part, list(earlier)).tolist():
                before, rows = earlier[number], (part == number) & (conv == earlier[number]["conv_id"])
                for name, base in BASES.items():
                    columns[name][rows] = np.uint64(before[name] % _WRAP) + np.uint64(pow(base, before["depth"], _WRAP)) * columns[name][rows]
                columns["depth"][rows] += before["depth"]
                columns["chars"][rows] += before["chars"]
            yield _replaced(batch, columns)
    return shifted


def ordered_turns(turns: DataFrame, keep: list[str] = (), order: list[Column] | None = None) -> DataFrame:
    """One row per turn: conv_id, depth (from 1), key_a, key_b, n_chars, chars (up to this turn) and the columns ``keep``.

    ``turns`` has conv_id, turn, role and text.  Rows follow each other by turn, a null one first, and
    equal turns by role and text.  Null roles and texts count as empty.  Rows without a conversation id
    belong to no conversation and are left out.  The result lies in a table below the checkpoint folder.
    """
    spark, path = turns.sparkSession, job_dir(turns.sparkSession, "turns")
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.withColumns({"conv_id": F.col("conv_id").cast("long"), "role": empty("role"), "text": empty("text")}).where("conv_id IS NOT NULL")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    zero = F.lit(0).cast("long")
    ranged = (rows.repartitionByRange(partitions, "conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
              .select("conv_id", *keep, F.xxhash64("role", "text").alias("key_a"), F.xxhash64("text", "role", F.lit(1)).alias("key_b"),
                      F.length("text").cast("long").alias("n_chars"), zero.alias("depth"), zero.alias("chars"), zero.alias("part")))
    ranged.mapInArrow(_numbered, ranged.schema).write.parquet(path)
    stored = spark.read.parquet(path)
    state = F.struct("conv_id", "depth", "chars", *BASES)
    edges = stored.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(state).alias("last")).orderBy("part").collect()  # a row per partition
    earlier, before = {}, None
    for edge in edges:
        last = edge["last"].asDict()
        if before and before["conv_id"] == edge["first"]:
            earlier[edge["part"]] = before
            if last["conv_id"] == edge["first"]:
                last = _continued(before, last)
        before = last
    if earlier:
        stored = stored.mapInArrow(_after(earlier), stored.schema)
    return stored.drop("part")
