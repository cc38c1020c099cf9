"""Change-stream merge: new typed log rows are enriched and their unseen events inserted.

The typed log table only receives appends, so reading it as a file stream
yields exactly the rows added since the last consumed offset; the checkpoint
records that offset, and a run with no new files starts no batch.

Each micro-batch is enriched, reduced to one row per complete event key (the
earliest arrival by landed time, file and row; rows with a NULL key part are all
kept), compared with the rows committed by earlier batches, and written as the
batch's own segment of the enriched table unless an earlier arrival is there already.  Every attempt
to write a segment has a folder of its own, and the first that is complete counts: a replayed batch
changes nothing once it is stored, and leftovers of a failed one are never read.  Segments are partitioned by the UTC event date and the comparison reads
only the dates present in the batch, so each batch scans a bounded slice of
the target instead of all of it.

Small segments add up, so :func:`compact` merges them into one large one from time to time.  Readers
change over once it is complete; those that started earlier go on with the old segments, which stay
where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.prefilter import parted
from ..operators.table_store import list_dir, path_exists
from ..plans.game_logs import ENRICHED_COLUMNS, MERGE_KEY, enrich
from ..plans.gamer_analytics import stored_first_arrivals

ARRIVAL = ["landed_ts", "log_file_name", "log_file_row_id"]


def _new_segment(root: str, number: int, compacted: bool = False) -> str:
    """An unused folder ``batch=<number>[c]-<attempt>`` for the rows of a batch, or of all batches up to it."""
    return f"{root}/batch={number:012d}{'c' * compacted}-{uuid.uuid4().hex}"


def _number(segment: str) -> tuple[int, bool]:
    """Batch number of a segment, and whether it holds all earlier batches as well."""
    number = segment.rsplit("batch=", 1)[1].split("-", 1)[0]
    return int(number.removesuffix("c")), number.endswith("c")


def committed_segments(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The newest compacted segment, if any, and the segments of all batches after it."""
    compacted, batches = {}, {}
    for name in list_dir(spark, root):
        if name.startswith("batch=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            number, whole = _number(name)
            (compacted if whole else batches).setdefault(number, f"{root}/{name}")
    last = max(compacted, default=-1)
    return [compacted[n] for n in [last] if compacted] + [batches[n] for n in sorted(batches) if n > last and (before is None or n < before)]


SEGMENT_SCHEMA = ("ip_address string, gamer_name string, game_event_name string, "
                  "game_event_utc timestamp_ntz, city string, region string, country string, "
                  "gamer_ltz_name string, game_event_ltz timestamp_ntz, dow_name string, tod_name string, "
                  "landed_ts timestamp, log_file_name string, log_file_row_id bigint, event_date date")


def _read_segments(spark: SparkSession, root: str, segments: list[str]) -> DataFrame:
    # The schema is given because a batch that located no event leaves a segment without files.
    return spark.read.schema(SEGMENT_SCHEMA).option("basePath", root).parquet(*segments)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table maintained by the merge, in its declared columns.

    An event that a later batch delivers with an earlier arrival stands in both segments; the
    earliest arrival counts, so the table doesn't depend on how files were dealt to batches.
    """
    settled, merged = _settled_and_merged(spark, root, committed_segments(spark, root))
    return settled.union(merged).select(*ENRICHED_COLUMNS)


def _settled_and_merged(spark: SparkSession, root: str, segments: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of the segments, each event once: compacted dates that no later batch touches, as they are stored, and all others."""
    columns = [*ENRICHED_COLUMNS, *ARRIVAL, "event_date"]
    none = spark.createDataFrame([], SEGMENT_SCHEMA).select(*columns)
    if not segments:
        return none, none
    if not _number(segments[0])[1]:
        return none, stored_first_arrivals(_read_segments(spark, root, segments).select(*columns))
    settled = _read_segments(spark, root, segments[:1]).select(*columns)
    if len(segments) == 1:
        return settled, none
    later = _read_segments(spark, root, segments[1:]).select(*columns)
    touched = F.col("event_date").isin([r[0] for r in later.select("event_date").distinct().collect()])  # as many as dates
    return settled.where(~touched), stored_first_arrivals(settled.where(touched).union(later))


def compact(spark: SparkSession, root: str) -> bool:
    """Merge all segments into one with few files per event date; returns whether there was anything to merge.

    Merges may go on meanwhile: batches after the last one seen here stay segments of their own.  A run
    that is cut off leaves a folder that no reader looks at.
    """
    segments = committed_segments(spark, root)
    if len(segments) < 2:
        return False
    last, _ = _number(segments[-1])
    settled, merged = _settled_and_merged(spark, root, segments)
    # Settled dates have few files already, so only the others are shuffled.
    (settled.union(merged.hint("rebalance", "event_date")).write.partitionBy("event_date")
     .parquet(_new_segment(root, last, compacted=True)))
    return True


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                ip_locations: DataFrame, time_of_day: DataFrame) -> None:
    """Enrich one micro-batch and commit its unseen events as segment ``batch_id``, unless the table holds the batch already."""
    stored = [_number(segment) for segment in committed_segments(spark, root)]
    if any(number == batch_id or whole and number > batch_id for number, whole in stored):
        return
    enriched = enrich(spark, batch, ip_locations, time_of_day, keep=ARRIVAL).withColumn("event_date", F.to_date("game_event_utc")).cache()
    try:
        earlier = committed_segments(spark, root, before=batch_id)
        fresh = firsts = stored_first_arrivals(enriched)
        if earlier:
            dates = [r[0] for r in enriched.select("event_date").distinct().collect()]
            stored = _read_segments(spark, root, earlier).where(F.col("event_date").isin(dates))
            # Most events meet no stored one; only those that may do so take part in the join.
            _, met = parted(stored, enriched, MERGE_KEY)
            seen = met.groupBy("event_date", *MERGE_KEY).agg(F.min(F.struct(*ARRIVAL)).alias("_seen"))
            unseen, rest = parted(firsts, met, MERGE_KEY)
            # A key with a NULL part matches nothing and is always new.
            rest = (rest.join(seen, ["event_date", *MERGE_KEY], "left")
                    .where(F.col("_seen").isNull() | (F.struct(*ARRIVAL) < F.col("_seen"))))
            fresh = unseen.union(rest.select(unseen.columns))
        # Rebalancing gives each date few files, and splits a date that is too large for one task.
        (fresh.select(*ENRICHED_COLUMNS, *ARRIVAL, "event_date").hint("rebalance", "event_date")
         .write.partitionBy("event_date").parquet(_new_segment(root, batch_id)))
    finally:
        enriched.unpersist()


def start_merge(spark: SparkSession, typed_dir: str, root: str, checkpoint_dir: str,
                ip_locations: DataFrame, time_of_day: DataFrame, available_now: bool = True,
                max_files_per_trigger: int | None = None, poll: str = "5 minutes") -> StreamingQuery:
    """Start (or resume) consuming the typed log table at ``typed_dir`` into the enriched table at ``root``."""
    typed_schema = spark.read.parquet(typed_dir).schema
    reader = spark.readStream.schema(typed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(typed_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_batch(spark, batch, batch_id, root, ip_locations, time_of_day)

    writer = (changes.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
    return writer.start()


def unmerged(spark: SparkSession, typed_dir: str, checkpoint_dir: str) -> DataFrame:
    """Rows of the typed log table that the merge has yet to consume.  Looking changes nothing.

    The merge's own checkpoint tells which files its last completed batch reached, so only the files after it are read.
    """
    table = spark.read.parquet(typed_dir)
    done = max((int(n) for n in list_dir(spark, f"{checkpoint_dir}/commits") if n.isdigit()), default=None)
    if done is None:
        return table
    name = lambda path: F.substring_index(path, "/", -1)  # unique, as Spark names them
    reached = spark.read.text(f"{checkpoint_dir}/offsets/{done}").select(F.get_json_object("value", "$.logOffset").cast("long").alias("offset"))
    offset = reached.agg(F.max("offset")).first()[0]
    entries = spark.read.text(f"{checkpoint_dir}/sources/0").select(F.from_json("value", "path string, batchId long").alias("e"))
    consumed = entries.where(F.col("e.batchId") <= offset).select(name(F.col("e.path")).alias("name"))
    files = spark.createDataFrame([(f,) for f in table.inputFiles()], "path string").withColumn("name", name(F.col("path")))
    pending = [r[0] for r in files.join(consumed, "name", "left_anti").select("path").collect()]
    return spark.read.schema(table.schema).parquet(*pending) if pending else table.limit(0)
