"""JSON documents: whole-file arrays and one-document-per-row text columns.

Documents are parsed into VARIANT values.  Paths are case-sensitive, a JSON null
or an absent member reads as NULL, and a value that is not an array explodes to
no rows.  Positions are kept so that element order survives the explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Text parsed as VARIANT; invalid JSON gives NULL instead of failing the load."""
    return F.try_parse_json(text)


def get(v: Column, path: str, dtype: str = "string") -> Column:
    """The value at a JSON path cast to ``dtype``; NULL when absent, JSON null or not castable."""
    return F.try_variant_get(v, path if path.startswith("$") else f"$.{path}", dtype)


def elements(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>`` (NULL when absent or not an array)."""
    return F.try_variant_get(v, path, "array<variant>")


def present(v: Column, path: str) -> Column:
    """Whether the member at ``path`` is present and not JSON null."""
    m = F.try_variant_get(v, path if path.startswith("$") else f"$.{path}", "variant")
    return F.coalesce(m.isNotNull() & ~F.is_variant_null(m), F.lit(False))


def explode_array(df: DataFrame, v: Column, keep: list[str], path: str = "$",
                  pos_name: str = "position", elem_name: str = "elem",
                  one_based: bool = False) -> DataFrame:
    """One row per element of the array at ``path``, with its position and the kept columns."""
    exploded = df.select(*keep, F.posexplode(elements(v, path)).alias("_pos", elem_name))
    pos = (F.col("_pos") + 1).cast("bigint") if one_based else F.col("_pos")
    return exploded.select(*keep, pos.alias(pos_name), elem_name)
