"""Shop input data: one Parquet file or directory `NAME.parquet` per table, read with explicit schemas."""

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartwarden import files
from cartwarden.schemas import (
    CHECKOUT_DDL,
    MESSAGE_DDL,
    ORDERS,
    PRODUCTS,
    REVIEW_DDL,
    USERS,
    VOUCHERS,
    TableSpec,
)

BATCH_BYTES_SETTING = "spark.cartwarden.bytesPerMicroBatch"
DEFAULT_BATCH_BYTES = 32 * 2**30
BATCH_MESSAGES_SETTING = "spark.cartwarden.messagesPerBatch"
DEFAULT_BATCH_MESSAGES = 100_000_000


class TableSource(Protocol):
    """A source of the users, products, vouchers and orders tables."""

    def read(self, spec: TableSpec) -> DataFrame: ...


def get_messages_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of messages per batch for jobs that depend on message ordering."""
    return int(spark.conf.get(BATCH_MESSAGES_SETTING, str(DEFAULT_BATCH_MESSAGES)))


def stream_parquet(
    spark: SparkSession, path: str, ddl: str, in_order: bool = True
) -> DataFrame:
    """Stream a Parquet file or directory from the beginning.

    Rows are unordered across files that were written together. With `in_order`, each micro-batch therefore includes
    all available files, and the job splits it by sequence number. Otherwise the source splits a backlog into
    micro-batches by size.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", "true")
    if not in_order:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
    return reader.parquet(path)


class ShopData:
    """Reads a snapshot of the operational store (`stored_*`) and the incremental data received since."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        return self._load(f"stored_{spec.name}", spec.ddl)

    def users(self) -> DataFrame:
        return self.read(USERS)

    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    def vouchers(self) -> DataFrame:
        return self.read(VOUCHERS)

    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    def feed(self, spec: TableSpec) -> DataFrame:
        return self._load(f"{spec.name.removesuffix('s')}_feed", spec.feed_ddl)

    def checkouts(self) -> DataFrame:
        return self._load("checkouts", CHECKOUT_DDL)

    def messages(self) -> DataFrame:
        return self._load("order_messages", MESSAGE_DDL)

    def reviews(self) -> DataFrame:
        return self._load("order_reviews", REVIEW_DDL)

    def message_stream(self, in_order: bool = True) -> DataFrame:
        return stream_parquet(
            self.spark, self._path("order_messages"), MESSAGE_DDL, in_order
        )

    def checkout_stream(self, in_order: bool = False) -> DataFrame:
        return stream_parquet(
            self.spark, self._path("checkouts"), CHECKOUT_DDL, in_order
        )

    def review_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self._path("order_reviews"), REVIEW_DDL, in_order=False
        )

    def _load(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
