"""Smoothie orders: declared-schema checks, updates, deletes and inserts with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import dense_keys, next_sequence_start
from ..operators.mutations import (delete_where, duplicate_keys, enforce_unique,
                                   first_failed_rule, insert_rows, max_length_rule,
                                   not_null_rule, update_where)
from ..operators.table_store import StoredTable
from ..session import job_dir
from ..tables import read_table

ORDER_COLUMNS = ["order_uid", "order_filled", "name_on_order", "ingredients", "order_ts"]

def order_rules():
    """The declared orders table: name up to 100 characters, ingredients up to 200, a key."""
    return [max_length_rule("name_on_order", 100), max_length_rule("ingredients", 200),
            not_null_rule("order_uid")]


def _orders(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "smoothie_orders").select(*ORDER_COLUMNS)


def orders_fill_unnamed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark orders without a name as filled, committed as the table's next version."""
    table = StoredTable(spark, job_dir(spark, "orders"))
    table.write(_orders(spark, sf_dir))
    table.write(update_where(table.read(), {"order_filled": F.lit(True)},
                             F.col("name_on_order").isNull()))
    return table.read()


def order_uid_duplicates(spark: SparkSession, sf_dir: str, enforce: bool = False) -> DataFrame:
    """Order ids held by more than one row; with ``enforce`` a duplicate rejects the load."""
    orders = _orders(spark, sf_dir)
    if enforce:
        enforce_unique(orders, ["order_uid"])
    return duplicate_keys(orders, ["order_uid"])


def conform_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split orders into conforming rows and a quarantine with the first broken rule.

    Both outputs come from one pass: the rows are written once, partitioned by
    their status, and the orders table is the conforming partition.
    """
    root = job_dir(spark, "conform_orders")
    checked = _orders(spark, sf_dir).withColumn("reason", first_failed_rule(order_rules()))
    (checked.withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantine"))
     .write.partitionBy("status").parquet(f"{root}/checked"))
    stored = spark.read.parquet(f"{root}/checked")
    return stored.where(F.col("status") == "ok").select(*ORDER_COLUMNS)


def quarantined_orders(spark: SparkSession, checked_root: str) -> DataFrame:
    """The quarantine written by :func:`conform_orders`, with the reason of each row."""
    stored = spark.read.parquet(f"{checked_root}/checked")
    return stored.where(F.col("status") == "quarantine").select(*ORDER_COLUMNS, "reason")


def delete_filled_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return delete_where(_orders(spark, sf_dir), F.col("order_filled"))


def append_orders_with_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert orders that give only name and ingredients; the rest take their defaults.

    ``order_uid`` continues the order sequence past every existing id,
    ``order_filled`` defaults to false and ``order_ts`` to the insert time.
    """
    orders = _orders(spark, sf_dir)
    requests = orders.where(F.col("ingredients").isNotNull()).select("name_on_order", "ingredients")
    first = next_sequence_start(orders, "order_uid", 1001)
    # The row number spreads equal requests over many tasks.
    numbered = requests.withColumn("row", F.monotonically_increasing_id())
    keyed = dense_keys(numbered, ["name_on_order", "ingredients", "row"], "order_uid", first)
    return insert_rows(orders, keyed, defaults={
        "order_filled": F.lit(False),
        "order_ts": F.localtimestamp(),
    })


UNNAMED_FILLED_SQL = """
SELECT order_uid, CASE WHEN name_on_order IS NULL THEN true ELSE order_filled END AS order_filled,
       name_on_order, ingredients, order_ts
FROM smoothie_orders
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_uid, count(*)::BIGINT AS occurrences,
       count(DISTINCT row(order_uid, order_filled, name_on_order, ingredients, order_ts)) = 1 AS identical
FROM smoothie_orders WHERE order_uid IS NOT NULL
GROUP BY order_uid HAVING count(*) > 1
"""

CONFORMING_ORDERS_SQL = """
SELECT order_uid, order_filled, name_on_order, ingredients, order_ts FROM smoothie_orders
WHERE (name_on_order IS NULL OR length(name_on_order) <= 100)
  AND (ingredients IS NULL OR length(ingredients) <= 200)
  AND order_uid IS NOT NULL
"""

OPEN_ORDERS_SQL = """
SELECT order_uid, order_filled, name_on_order, ingredients, order_ts FROM smoothie_orders
WHERE NOT coalesce(order_filled, false)
"""

REFERENCE_SQL = {
    "orders_fill_unnamed": UNNAMED_FILLED_SQL,
    "order_uid_duplicates": DUPLICATE_ORDER_IDS_SQL,
    "conform_orders": CONFORMING_ORDERS_SQL,
    "delete_filled_orders": OPEN_ORDERS_SQL,
}
