"""SQL functions for the cafe-distance lookups, callable from SQL text and DataFrames.

Spark SQL functions are inlined by the analyzer, so calling them costs nothing
over writing the expression out.  Spark does not overload a name by argument
list, so the point form has its own name; :func:`distance_to_cafe` dispatches
between them by arity for Python callers.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The cafe the neighbourhood queries measure from (longitude, latitude).
CAFE_LNG, CAFE_LAT = -104.97300245114094, 39.76471253574085

_HAVERSINE = ("2 * 6371008.8 * asin(sqrt(least(1.0D, pow(sin(radians(lat - ({lat0})) / 2), 2)"
              " + cos(radians({lat0})) * cos(radians(lat)) * pow(sin(radians(lng - ({lng0})) / 2), 2))))")


def register(spark: SparkSession) -> None:
    """Create the temporary functions ``distance_to_cafe(lng, lat)`` and ``distance_to_cafe_point(wkt)``."""
    body = _HAVERSINE.format(lng0=CAFE_LNG, lat0=CAFE_LAT)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION distance_to_cafe(lng DOUBLE, lat DOUBLE) "
              f"RETURNS DOUBLE RETURN {body}")
    point = r"'(?i)POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)'"
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION distance_to_cafe_point(wkt STRING) RETURNS DOUBLE "
              f"RETURN distance_to_cafe(try_cast(regexp_extract(wkt, {point}, 1) AS DOUBLE), "
              f"try_cast(regexp_extract(wkt, {point}, 2) AS DOUBLE))")


def distance_to_cafe(*args: Column) -> Column:
    """``distance_to_cafe(lng, lat)`` or ``distance_to_cafe(wkt_point)``, chosen by argument count."""
    if len(args) == 2:
        return F.call_function("distance_to_cafe", *args)
    if len(args) == 1:
        return F.call_function("distance_to_cafe_point", *args)
    raise TypeError("distance_to_cafe takes (lng, lat) or (point)")
