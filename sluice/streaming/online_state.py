"""Who is online now: each gamer's latest login or logout, kept up to date as log files arrive.

A gamer's state is the greatest of all states that their events give, compared by time first.  So the
order in which files arrive, files delivered twice and batches that run again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.table_store import StoredTable
from ..plans.game_logs import enrich
from .log_ingest import typed_stream


def latest_states(enriched: DataFrame) -> DataFrame:
    """One row per gamer: gamer_name and state.  At equal times a logout comes after a login, then places compare as text."""
    kind = F.lower(F.trim(F.col("game_event_name")))
    state = F.struct(F.col("game_event_utc").alias("since"), (kind == "logout").alias("logged_out"), "country", "region", "city")
    return (enriched.where(F.col("gamer_name").isNotNull() & kind.isin("login", "logout"))
            .groupBy("gamer_name").agg(F.max(state).alias("state")))


def merge_states(table: StoredTable, enriched: DataFrame) -> bool:
    """Take newer states into the stored table of one row per gamer; returns whether there were any."""
    latest = latest_states(enriched).persist()
    try:
        if not table.exists():
            table.write(latest)
            return True
        stored = table.read()
        newer = latest.join(stored.withColumnRenamed("state", "old"), "gamer_name", "left").where("old IS NULL OR state > old")
        if newer.isEmpty():
            return False
        table.write(stored.unionByName(latest).groupBy("gamer_name").agg(F.max("state").alias("state")))
        return True
    finally:
        latest.unpersist()


def start_online_state(spark: SparkSession, landing_dir: str, table: StoredTable, checkpoint_dir: str, ip_locations: DataFrame,
                       time_of_day: DataFrame, available_now: bool = True, max_files_per_trigger: int | None = None,
                       poll: str = "1 minute") -> StreamingQuery:
    """Start (or resume) keeping ``table`` up to date with the log files that land in ``landing_dir``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_states(table, enrich(spark, batch, ip_locations, time_of_day))

    writer = typed_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
    return writer.start()


def online_gamers(table: StoredTable) -> DataFrame:
    """Every gamer with their place, whether they are online, and since when."""
    return table.read().select("gamer_name", (~F.col("state.logged_out")).alias("online"), "state.since", "state.country", "state.region", "state.city")
