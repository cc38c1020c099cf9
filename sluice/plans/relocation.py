"""Keep enriched log events right when the address location table is corrected.

The two versions of the location table are compared first.  Only events whose address lies in a
range that was added, removed or changed are located again, from the typed logs; all others keep their
rows.  Events are stored by the first octet of their address, and a correction writes anew only
the parts that it touches.  A small manifest names the folder that holds each part, so
readers change to the new state in one step and a run that is cut off changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ip import ip_to_int
from ..operators.range_join import range_join
from ..operators.table_store import StoredTable
from .game_logs import ENRICHED_COLUMNS, enrich, usable_ranges

#: One part for every first octet.
PART_BITS = 24
RANGE = ["start_ip_int", "end_ip_int", "city", "region", "country", "timezone"]


def changed_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Address intervals (lo, hi) in which the two tables differ."""
    sides = before.select(*RANGE, F.lit(1).alias("side")).union(after.select(*RANGE, F.lit(-1).alias("side")))
    differing = sides.groupBy(*RANGE).agg(F.sum("side").alias("left")).where("left <> 0")
    return differing.select(F.col("start_ip_int").alias("lo"), F.col("end_ip_int").alias("hi")).distinct()


def touched(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each distinct address text of ``rows`` that lies in one of the intervals."""
    addresses = rows.select("ip_address").distinct().withColumn("_address", ip_to_int(F.col("ip_address"))).where("_address IS NOT NULL")
    return range_join(addresses, "_address", intervals, "lo", "hi").select("ip_address").distinct()


@dataclass
class LocatedLogs:
    """The enriched events below ``root``, with the version of the location table that they were made with."""

    spark: SparkSession
    root: str

    @property
    def _manifest(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/manifest")

    def _commit(self, events: DataFrame, locations: DataFrame, kept: list[tuple[int, str]]) -> None:
        """Write parts and locations, then name them; nothing counts before the manifest is there."""
        part = F.shiftright(ip_to_int(F.col("ip_address")), PART_BITS).cast("int")
        path = f"{self.root}/state_{uuid.uuid4().hex}"
        events.select(*ENRICHED_COLUMNS, part.alias("part")).hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/events")
        locations.select(*RANGE).write.parquet(f"{path}/locations")
        written = [(r[0], path) for r in self.spark.read.schema(self._schema(events)).parquet(f"{path}/events").select("part").distinct().collect()]
        rows = kept + written + [(-1, path)]  # -1: where the location table lies
        self._manifest.write(self.spark.createDataFrame(rows, "part int, path string").coalesce(1))

    @staticmethod
    def _schema(events: DataFrame):
        return events.select(*ENRICHED_COLUMNS, F.lit(0).alias("part")).schema

    def _state(self) -> dict[int, str]:
        return {r["part"]: r["path"] for r in self._manifest.read().collect()}  # at most 257 rows

    def build(self, logs: DataFrame, locations: DataFrame, time_of_day: DataFrame) -> None:
        """Locate all typed ``logs`` from scratch."""
        ranges = usable_ranges(self.spark, locations)
        self._commit(enrich(self.spark, logs, locations, time_of_day), ranges, [])

    def read(self, parts: list[int] | None = None) -> DataFrame:
        state = self._state()
        paths = [f"{path}/events/part={part}" for part, path in state.items() if part >= 0 and (parts is None or part in parts)]
        if not paths:
            return self.spark.createDataFrame([], self.spark.read.parquet(*[f"{p}/events" for p in state.values()][:1]).select(*ENRICHED_COLUMNS).schema)
        return self.spark.read.parquet(*paths).select(*ENRICHED_COLUMNS)

    def relocate(self, logs: DataFrame, locations: DataFrame, time_of_day: DataFrame) -> int:
        """Bring the events up to date with corrected ``locations``; returns how many parts were written anew."""
        state = self._state()
        ranges = usable_ranges(self.spark, locations)
        intervals = changed_ranges(self.spark.read.parquet(f"{state[-1]}/locations"), ranges)
        octets = F.explode(F.sequence(F.shiftright("lo", PART_BITS), F.shiftright("hi", PART_BITS)))
        parts = sorted(int(r[0]) for r in intervals.select(octets).distinct().collect())  # at most 256
        if not parts:
            return 0
        moved = touched(logs, intervals)
        stale = self.read(parts).join(moved, "ip_address", "left_anti").select(*ENRICHED_COLUMNS)
        fresh = enrich(self.spark, logs.join(moved, "ip_address", "left_semi"), locations, time_of_day)
        kept = [(part, path) for part, path in state.items() if part >= 0 and part not in parts]
        self._commit(stale.unionByName(fresh), ranges, kept)
        return len(parts)
