"""Helpers for building small shop datasets and comparing query results."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartwarden.queries import load_sql_definition
from cartwarden.schemas import CHECKOUT_DDL, MASTERS, MESSAGE_DDL, REVIEW_DDL, TABLES

SHOP_TABLES = {
    **{f"stored_{spec.name}": spec.ddl for spec in TABLES},
    **{f"{spec.name[:-1]}_feed": spec.feed_ddl for spec in MASTERS},
    "checkouts": CHECKOUT_DDL,
    "order_messages": MESSAGE_DDL,
    "order_reviews": REVIEW_DDL,
}
NOON = datetime(2025, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_JSON_COLUMNS = {
    "encode_orders": "value",
    "publish_orders": "value",
    "fraud_alerts": "payload",
}


def to_arrow(rows: Sequence[Mapping], ddl: str) -> pa.Table:
    """Build an Arrow table from dict rows and a DDL schema, filling missing columns with null."""
    fields = [column.split() for column in ddl.split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark: SparkSession, rows: Sequence[Mapping], ddl: str) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, ddl), ddl)


def write_shop(
    shop_dir: Path, tables: Mapping[str, Sequence[Mapping]], files_per_table: int = 1
) -> str:
    """Write a shop dataset as Parquet, distributing rows round-robin across files. Omitted tables are empty."""
    for name, ddl in SHOP_TABLES.items():
        (shop_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files_per_table):
            rows = tables.get(name, [])[part::files_per_table]
            pq.write_table(
                to_arrow(rows, ddl),
                shop_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(shop_dir)


def order(order_id: str, **overrides) -> dict:
    """Build an order whose default values trigger no fraud rules."""
    defaults = {
        "user_id": "U1",
        "product_id": "P1",
        "quantity": 1,
        "amount": 100_000,
        "voucher_code": None,
    }
    return {
        "order_id": order_id,
        **defaults,
        "country": "ID",
        "created_date": NOON,
        **overrides,
    }


def message(
    arrival_seq: int, order_id: str, received_at: datetime | None = None, **overrides
) -> dict:
    return {
        "arrival_seq": arrival_seq,
        "received_at": received_at or NOON + timedelta(seconds=arrival_seq),
        "value": json.dumps(order(order_id, **overrides), default=datetime.isoformat),
    }


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sorted(
        [tuple(row) for row in (rows.select(*columns) if columns else rows).collect()]
    )


def _sorted(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect(shop_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = Path(shop_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_rows(shop_dir: str, sql: str) -> list[tuple]:
    with connect(shop_dir) as connection:
        return connection.sql(sql).fetchall()


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark file names are unique, so an unchanged set means nothing was written."""
    return set(directory.rglob("*.parquet"))


def assert_matches_sql(result_df: DataFrame, name: str, shop_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named query's SQL definition."""
    with connect(shop_dir) as connection:
        expected = pa.table(connection.sql(load_sql_definition(name)))
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    def normalize_rows(table: pa.Table) -> list[tuple]:
        columns = table.to_pydict()
        if name in _JSON_COLUMNS:
            columns[_JSON_COLUMNS[name]] = [
                json.dumps(json.loads(text)) for text in columns[_JSON_COLUMNS[name]]
            ]
        return _sorted(list(zip(*columns.values())))

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
