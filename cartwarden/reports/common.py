"""Helpers shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date


def with_order_day(orders: DataFrame) -> DataFrame:
    """Drop orders with a null `created_date` and add the order date as `order_day`."""
    return orders.filter(col("created_date").isNotNull()).withColumn(
        "order_day", to_date("created_date")
    )
