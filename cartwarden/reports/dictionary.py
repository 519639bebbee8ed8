"""Data dictionary with column types and profiling statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)


def build_data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type category and exact row, null and distinct counts for each column of each table."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, table) for name, table in tables.items()),
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    """Profile all columns of a table in a single scan."""
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            lit(_classify_data_type(field.dataType)).alias("data_kind"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            count_distinct(field.name).alias("distinct_count"),
        )
        for field in table.schema
    )
    return table.agg(array(*column_stats).alias("columns")).select(
        lit(name).alias("table_name"), inline("columns")
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return "timestamp"
    return "integer" if isinstance(data_type, IntegralType) else "text"
