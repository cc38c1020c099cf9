"""Game log records: one JSON document per record, with file lineage.

The landing table holds ``log_file_name``, ``log_file_row_id``, ``landed_ts``
and ``raw_log``.  Each document is parsed once; keys are matched exactly
(case-sensitive) and a JSON null or an absent key both read as NULL.
Two record shapes share the table: older records carry ``agent`` and newer ones
``ip_address``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

from ..functions.timefn import parse_iso_ntz

TYPED_LOG_SCHEMA = StructType([
    StructField("log_file_name", StringType()),
    StructField("log_file_row_id", LongType()),
    StructField("load_ltz", TimestampType()),
    StructField("datetime_iso8601", TimestampNTZType()),
    StructField("user_event", StringType()),
    StructField("user_login", StringType()),
    StructField("ip_address", StringType()),
])


# Members read from each record; JSON field names match exactly (case-sensitive).
LOG_FIELDS = StructType([
    StructField("datetime_iso8601", StringType()),
    StructField("ip_address", StringType()),
    StructField("user_event", StringType()),
    StructField("user_login", StringType()),
    StructField("agent", StringType()),
])


def parsed_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns beside the record's members, each document parsed exactly once.

    The parse sits inside a one-element generator: filters on the parsed members
    (including the not-null filters Spark infers for join keys) then stay above
    it instead of being pushed down and re-parsing the document per condition.
    Text that is not JSON gives NULL members.
    """
    row = F.struct(*[F.col(c) for c in keep], F.from_json(F.col("raw_log"), LOG_FIELDS).alias("_doc"))
    flat = records.select(F.inline(F.array(row)))
    return flat.select(*keep, *[F.col(f"_doc.{f.name}").alias(f.name) for f in LOG_FIELDS.fields])


def typed_fields(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed log fields next to the ``keep`` columns of the landing table."""
    keep = keep or []
    p = parsed_records(records, keep)
    return p.select(*keep,
                    parse_iso_ntz(F.col("datetime_iso8601")).alias("datetime_iso8601"),
                    "user_event", "user_login", "ip_address")


def load_stamp() -> Column:
    """The load time truncated to the second, one value per query run."""
    return F.date_trunc("second", F.current_timestamp())


def typed_log_rows(records: DataFrame, load_ltz: Column | None = None) -> DataFrame:
    """The typed log table rows for landed records, with lineage and load time."""
    t = typed_fields(records, keep=["log_file_name", "log_file_row_id"])
    return t.select("log_file_name", "log_file_row_id",
                    (load_ltz if load_ltz is not None else load_stamp()).alias("load_ltz"),
                    "datetime_iso8601", "user_event", "user_login", "ip_address")


def current_shape_view(records: DataFrame) -> DataFrame:
    """Records of the current shape: those whose ``ip_address`` is not NULL, raw text kept."""
    t = typed_fields(records, keep=["raw_log"])
    return (t.where(F.col("ip_address").isNotNull())
            .select("ip_address", "user_event", "user_login", "datetime_iso8601", "raw_log"))


def with_feed_shape(records: DataFrame, keep: list[str]) -> DataFrame:
    """Adds ``shape``: 'old' when ``agent`` has a value, else 'new' when ``ip_address`` has one, else 'unknown'.

    JSON null and an absent member both count as no value.
    """
    p = parsed_records(records, keep)
    shape = (F.when(F.col("agent").isNotNull(), F.lit("old"))
             .when(F.col("ip_address").isNotNull(), F.lit("new"))
             .otherwise(F.lit("unknown")))
    return p.select(*keep, shape.alias("shape"))
