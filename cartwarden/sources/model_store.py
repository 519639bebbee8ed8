"""Versioned storage for model tables. Each build writes new versions and publishes them with one atomic rename.

While a build is in progress, or if it fails, readers see the latest completed build. Earlier builds are retained
because readers may still be using them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cartwarden import files
from cartwarden.sources.tables import MissingTableError

MODEL_TABLES = (
    "dim_users",
    "dim_products",
    "fact_orders",
    "mart_fraud_analysis",
    "mart_fraud_by_product",
    "mart_total_saved_grand",
)


class ModelStore:
    """Stores models under `root`: `versions/MODEL` has a partition per build, `completed` a row per completed build."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.completed_path = f"{root}/completed"

    def builds(self) -> list[str]:
        """List the IDs of completed builds, oldest first."""
        return [
            name.removeprefix("build=")
            for name in files.list_visible_entries(self.spark, self.completed_path)
        ]

    def read(self) -> dict[str, DataFrame]:
        """Return the six tables of the latest completed build, keyed by name."""
        if not (build_ids := self.builds()):
            raise MissingTableError(f"no models have been built at {self.root}")
        return {
            name: self.spark.read.parquet(self.path(name, build_ids[-1]))
            for name in MODEL_TABLES
        }

    def versions_path(self, name: str) -> str:
        return f"{self.root}/versions/{name}"

    def path(self, name: str, build_id: str) -> str:
        return f"{self.versions_path(name)}/build={build_id}"

    def new_build(self) -> str:
        """Generate a unique build ID that sorts after those of all completed builds."""
        build_number = (
            max(
                (int(build_id[1:].partition("-")[0]) for build_id in self.builds()),
                default=0,
            )
            + 1
        )
        return f"b{build_number:08d}-{uuid.uuid4().hex[:12]}"

    def complete(self, build_id: str) -> None:
        marker_df = self.spark.range(1, numPartitions=1).select(
            current_timestamp().alias("completed_at")
        )
        files.write_whole(marker_df, self.completed_path, f"build={build_id}")
