"""JDBC source for daily loads, for shops that keep their operational store in their own database."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwarden.schemas import TableSpec


def build_day_predicates(day: date, connections: int) -> list[str]:
    """Split a day into one predicate per connection, each suitable for an index range scan."""
    bounds = (
        datetime.combine(day, time()) + timedelta(days=1) * i / connections
        for i in range(connections + 1)
    )
    template = "created_date >= TIMESTAMP '{}' AND created_date < TIMESTAMP '{}'"
    return [template.format(start, end) for start, end in pairwise(bounds)]


class JdbcDaySource:
    """Reads one day of the four tables over JDBC. Requires the database's JDBC driver on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        day: date,
        connections: int = 24,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.predicates = build_day_predicates(day, connections)
        self.properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(properties or {}),
        }

    def read(self, spec: TableSpec) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url, spec.name, predicates=self.predicates, properties=self.properties
        )
        return df.select(
            *(col(field.name).cast(field.sql_type) for field in spec.fields)
        )
