"""Erase all records of gamers who ask for it from the stored log tables, and keep them out of later loads.

A record belongs to a gamer if its member ``user_login``, in any letter case of the key, names them.  Logins
are compared without letter case and outer spaces.  The raw table alone shows all of this, so it tells which
records go, by file name and row number, and is itself cleaned last: a run that is cut off can start again.

Tables get a new state without the records.  Their earlier states still hold them until the owner of the tables
deletes the folders that ``StoredTable.replaced_paths`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prefilter import parted, without
from ..operators.table_store import StoredTable
from ..session import job_dir

RECORD = ["log_file_name", "log_file_row_id"]


def logins(raw_log: Column) -> Column:
    """All values that a log document gives for ``user_login``, in any letter case of the key."""
    members = F.map_entries(F.from_json(raw_log, "map<string,string>"))
    return F.transform(F.filter(members, lambda m: F.lower(m["key"]) == "user_login"), lambda m: m["value"])


def _gamer(login: Column) -> Column:
    return F.lower(F.trim(login))


def records_of(records: DataFrame, requests: DataFrame) -> DataFrame:
    """File name and row number of the raw ``records`` that belong to a gamer named in ``requests`` (login)."""
    named = records.select(*RECORD, F.explode(logins(F.col("raw_log"))).alias("login")).select(*RECORD, _gamer(F.col("login")).alias("gamer"))
    return named.join(requests.select(_gamer(F.col("login")).alias("gamer")).distinct(), "gamer", "left_semi").select(*RECORD).distinct()


def _stored_records_of(records: DataFrame, requests: DataFrame) -> DataFrame:
    found = job_dir(records.sparkSession, "erased_records")
    records_of(records, requests).write.parquet(found)
    return records.sparkSession.read.parquet(found)


def permitted(records: DataFrame, requests: DataFrame) -> DataFrame:
    """The raw ``records`` that may be stored.  Every load after an erasure takes its records from here."""
    return without(records, _stored_records_of(records, requests), RECORD)


def erase(spark: SparkSession, requests: DataFrame, raw: StoredTable, others: dict[str, StoredTable]) -> dict[str, int]:
    """Remove the requested gamers' records from ``raw`` and from ``others``; returns how many rows each table lost.

    All tables carry file name and row number, which are never NULL.  A table that holds none of the records isn't written.
    """
    going, lost = _stored_records_of(raw.read(), requests), {}
    for name, table in {**others, "raw": raw}.items():
        rows = table.read()
        lost[name] = parted(rows, going, RECORD)[1].join(going, RECORD, "left_semi").count()
        if lost[name]:
            table.write(without(rows, going, RECORD))
    return lost
