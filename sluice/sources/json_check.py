"""Tell JSON documents that can't be read faithfully, and why.

Spark's own parser decides first.  It reads one value and ignores what follows, so a document is tried
as an element of an array and as a member of an object: only exactly one value fits both.  What it
turns down goes to a strict reader, which tells text that is not JSON from an object that has a key twice.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_JSON, REPEATED_KEY = "not JSON", "repeated key"


class _Fault(ValueError):
    pass


def _unique(pairs: list) -> None:
    if len({key for key, _ in pairs}) < len(pairs):
        raise _Fault(REPEATED_KEY)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fault_of(text: str) -> str | None:
    """Why a text can't be read faithfully, or None.  A text with both faults is not JSON."""
    try:
        json.loads(text, object_pairs_hook=_unique, parse_constant=_no_constant, parse_int=len, parse_float=len)
    except _Fault:
        try:
            json.loads(text, parse_constant=_no_constant, parse_int=len, parse_float=len)
        except ValueError:
            return NOT_JSON
        return REPEATED_KEY
    except ValueError:
        return NOT_JSON
    except RecursionError:  # nested deeper than either reader follows
        return NOT_JSON
    return None


def json_fault(text: Column) -> Column:
    """The fault of a document: 'not JSON', 'repeated key', or NULL for a sound one and for NULL."""
    fits = [F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull() for before, after in (("[", "]"), ('{"k":', "}"))]
    suspect = F.when(~(fits[0] & fits[1]), text)
    faults = F.pandas_udf(lambda texts: texts.map(lambda t: None if t is None else fault_of(t)).astype(object).where(texts.notna(), None), "string")
    return faults(suspect)


def unreadable(documents: DataFrame, text_col: str) -> DataFrame:
    """The rows whose document can't be read faithfully, with their ``reason``."""
    return documents.withColumn("reason", json_fault(F.col(text_col))).where(F.col("reason").isNotNull())
