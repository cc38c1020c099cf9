"""One scheduled run of the log pipeline: load newly landed files, then merge their events.

Both steps are ``availableNow`` streaming queries resumed from their
checkpoints, so a run processes exactly the files landed since the previous run
and a run with nothing new changes nothing.  The caller schedules runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .enriched_merge import read_enriched, start_merge
from .log_ingest import read_typed, start_ingest


@dataclass(frozen=True)
class PipelinePaths:
    """Where one log pipeline keeps its landing files, tables and checkpoints."""

    landing: str
    typed_table: str
    enriched_table: str
    checkpoints: str

    @staticmethod
    def under(root: str, landing: str) -> "PipelinePaths":
        return PipelinePaths(landing, f"{root}/typed_logs", f"{root}/enriched_logs",
                             f"{root}/_checkpoints")


def run_once(spark: SparkSession, paths: PipelinePaths, ip_locations: DataFrame,
             time_of_day: DataFrame, max_files_per_trigger: int | None = None) -> None:
    """Load new files into the typed table, then merge new typed rows into the enriched table."""
    q = start_ingest(spark, paths.landing, paths.typed_table, f"{paths.checkpoints}/ingest",
                     available_now=True, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    m = start_merge(spark, paths.typed_table, paths.enriched_table, f"{paths.checkpoints}/merge",
                    ip_locations, time_of_day, available_now=True,
                    max_files_per_trigger=max_files_per_trigger)
    m.awaitTermination()


def typed_table(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return read_typed(spark, paths.typed_table)


def enriched_table(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return read_enriched(spark, paths.enriched_table)
