"""Where each gamer plays from over time, so that a report can use the place that was valid at its moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import lead_by_key, running_sum_by_key
from ..operators.table_store import StoredTable
from ..session import checkpoint_root, job_dir
from .gamer_analytics import final_enriched

PLACE = ["country", "region", "city", "gamer_ltz_name"]
HISTORY_COLUMNS = ["gamer_name", "stay_no", *PLACE, "valid_from", "valid_to", "events"]


def _moments(enriched: DataFrame) -> DataFrame:
    """Events per gamer, moment and place; rows without a gamer have no history."""
    return (enriched.where(F.col("gamer_name").isNotNull()).groupBy("gamer_name", "game_event_utc", *PLACE)
            .agg(F.count(F.lit(1)).alias("events")))


def stays(enriched: DataFrame) -> DataFrame:
    """One row per unbroken run of a gamer's events at one place, valid until the next run begins.

    Events at the same time follow the order of their places' texts.  A gamer of any size is spread over many tasks.
    """
    order = ["game_event_utc", *PLACE]
    following = F.struct("game_event_utc", F.struct(*PLACE).alias("place"))
    events = lead_by_key(_moments(enriched), ["gamer_name"], order, following, "next")
    leaves = F.col("next").isNull() | ~F.col("next.place").eqNullSafe(F.struct(*PLACE))
    events = events.withColumn("left", leaves.cast("int")).withColumn("valid_to", F.when(leaves, F.col("next.game_event_utc"))).drop("next")
    numbered = running_sum_by_key(events, ["gamer_name"], order, "left", "ended")
    return (numbered.groupBy("gamer_name", (F.col("ended") - F.col("left") + 1).cast("bigint").alias("stay_no"), *PLACE)
            .agg(F.min("game_event_utc").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("events").alias("events")))


def refresh_history(table: StoredTable, enriched: DataFrame) -> bool:
    """Bring the stored history up to date with the enriched table; returns whether anything changed.

    Late events can split, extend or join earlier stays, so gamers whose events differ from those behind
    their stored stays get all their stays anew.  The others' rows are kept, and nothing is written if no gamer differs.
    """
    checkpoint_root(table.spark)
    content = F.xxhash64("game_event_utc", *[F.struct(F.col(c), F.col(c).isNull()) for c in PLACE], "events")
    marks = _moments(enriched).groupBy("gamer_name").agg(F.struct(F.sum("events").alias("events"), F.bit_xor(content).alias("content")).alias("mark"))
    if not table.exists():
        table.write(stays(enriched).join(marks, "gamer_name"))
        return True
    stored = table.read()
    before = stored.select("gamer_name", F.col("mark").alias("old")).distinct()
    changed = marks.join(before, "gamer_name", "full").where(~F.col("mark").eqNullSafe(F.col("old"))).select("gamer_name", "mark").checkpoint()
    if changed.isEmpty():
        return False
    anew = stays(enriched.join(changed, "gamer_name", "left_semi")).join(changed, "gamer_name")
    table.write(stored.join(changed, "gamer_name", "left_anti").unionByName(anew))
    return True


def read_history(table: StoredTable) -> DataFrame:
    return table.read().select(*HISTORY_COLUMNS)


def gamer_location_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the enriched events and the history made from them; returns the history as read back."""
    root = job_dir(spark, "location_history")
    events, history = StoredTable(spark, f"{root}/events"), StoredTable(spark, f"{root}/history")
    events.write(final_enriched(spark, sf_dir).select("gamer_name", "game_event_utc", *PLACE))
    refresh_history(history, events.read())
    return read_history(history)
