"""sluice: warehouse-style data engineering jobs expressed as Spark DataFrame plans.

The library loads delimited, JSON and Parquet data with row lineage, normalizes
nested documents, applies table mutations as new table states, enriches event
logs with IP location and local time, measures and searches geospatial data, and
runs the log pipeline incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
