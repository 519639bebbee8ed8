"""Type 2 slowly changing dimension (SCD) that tracks each product's name, category and price over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from cartwarden.operators.ordered import with_previous, with_running_total
from cartwarden.plans.ingest import validate_batches, get_valid_rows
from cartwarden.schemas import PRODUCTS
from cartwarden.sources.tables import UpsertTable
from cartwarden.workspace import Scratch

_TRACKED_COLUMNS = ("product_name", "category", "price")
_HISTORY_DDL = (
    "product_id string, number int, product_name string, category string, price bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, feed_seq bigint"
)
# Sentinel `feed_seq` for products that predate the feed.
_INITIAL_FEED_SEQ = -(2**63)


class ProductHistory:
    """SCD Type 2 table with one row per product version. A feed record creates a version if a tracked column changes.

    The store keeps only the first record for each product; this table captures later updates. Feed rows must be
    merged in complete batches and in `feed_seq` order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = UpsertTable(
            spark, f"{root}/product_history", _HISTORY_DDL, ["product_id", "number"]
        )

    def start(self, products: DataFrame) -> None:
        """Seed version 1 of the products that predate the feed. Does nothing if the table already has commits."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        initial_values = {
            "number": lit(1),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "is_current": lit(True),
        }
        if not self.versions.commits():
            self.versions.upsert(
                products.withColumns(
                    {**initial_values, "feed_seq": lit(_INITIAL_FEED_SEQ)}
                ),
                "start",
            )

    def merge(self, feed: DataFrame) -> None:
        """Insert new versions from the feed's valid batches and close the superseded ones in a single commit.

        The merge is idempotent: on replay, records up to the current version's `feed_seq` are skipped, and later
        ones match its tracked columns.
        """
        updates = get_valid_rows(
            validate_batches(feed, PRODUCTS), PRODUCTS
        ).withColumnRenamed("loaded_at", "valid_from")
        with Scratch(self.spark) as scratch:
            updates = scratch.keep(
                updates.select(
                    "product_id", *_TRACKED_COLUMNS, "valid_from", "feed_seq"
                ).distinct()
            )
            existing_versions = self.versions.read().join(
                updates.select("product_id").distinct(), "product_id", "left_semi"
            )
            current_versions = scratch.keep(
                existing_versions.filter("is_current").select(
                    *updates.columns, "number"
                )
            )
            current_seqs = current_versions.select(
                "product_id", col("feed_seq").alias("opened_at")
            )
            is_newer = col("feed_seq") > coalesce("opened_at", lit(_INITIAL_FEED_SEQ))
            new_updates = (
                updates.join(current_seqs, "product_id", "left")
                .filter(is_newer)
                .withColumn("number", lit(1))
            )

            combined_df = scratch.keep(
                current_versions.unionByName(
                    new_updates.select(*current_versions.columns)
                )
            )
            window_keys = ["product_id"], ["feed_seq"]
            lagged_df = with_previous(
                combined_df, *window_keys, _TRACKED_COLUMNS, scratch
            )
            is_unchanged = struct(*_TRACKED_COLUMNS) == struct(
                *(col("previous")[name].alias(name) for name in _TRACKED_COLUMNS)
            )
            version_starts = scratch.keep(
                lagged_df.filter(col("previous").isNull() | ~is_unchanged).drop(
                    "previous"
                )
            )
            if version_starts.count() > current_versions.count():
                # The running total starts at the current version number and increases by 1 per new version.
                cumulative_df = with_running_total(
                    version_starts,
                    *window_keys,
                    col("number"),
                    "so_far",
                    scratch=scratch,
                )
                numbered_df = scratch.keep(
                    cumulative_df.withColumn("number", col("so_far").cast("int"))
                )
                self.versions.upsert(
                    _close_superseded_versions(numbered_df),
                    f"merge{len(self.versions.commits())}",
                )

    def read(self) -> DataFrame:
        """Return all versions. Each is valid from its load time (null if it predates the feed) until the next one's."""
        version = col("number").alias("version")
        return self.versions.read().select(
            "product_id",
            version,
            *_TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "is_current",
        )


def _close_superseded_versions(versions: DataFrame) -> DataFrame:
    end_times = versions.select(
        "product_id",
        (col("number") - 1).alias("number"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["product_id", "number"], "left").withColumn(
        "is_current", col("valid_to").isNull()
    )
