"""Buyer segmentation using k-means on each buyer's share of foreign, night, bulk and voucher orders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
)

from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.text import is_non_empty
from cartwarden.learning.layout import repartition_deterministically
from cartwarden.workspace import materialize

SHARE_COLUMNS = ("foreign_share", "night_share", "bulk_share", "voucher_share")

Centroid = tuple[float, ...]


def compute_buyer_shares(
    orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    flags = (
        policy.is_foreign(),
        policy.is_night(),
        policy.is_bulk(),
        is_non_empty("voucher_code"),
    )
    shares = (
        avg(flag.cast("int")).alias(name) for name, flag in zip(SHARE_COLUMNS, flags)
    )
    return (
        orders.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("order_count"), *shares)
    )


def segment_buyers(
    orders: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each buyer's shares and `segment`. No segment is empty as long as there are enough distinct profiles."""
    buyers = materialize(compute_buyer_shares(orders, policy), "buyers")
    # Shares are ratios of small counts, so there are far fewer distinct profiles than buyers.
    profiles = materialize(
        buyers.groupBy(*SHARE_COLUMNS).agg(count("*").alias("buyers")), "profiles"
    )
    centroids = _reseed_empty_clusters(
        profiles, _fit_kmeans(profiles, num_segments, seed), num_segments
    )
    return buyers.withColumn(
        "segment", _find_nearest_centroid(centroids)["segment"] if centroids else lit(0)
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(
        count("*").alias("users"), *(avg(name).alias(name) for name in SHARE_COLUMNS)
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int, seed: int) -> list[Centroid]:
    profile_count = profiles.count()
    if profile_count <= num_segments:
        return sorted(tuple(row) for row in profiles.select(*SHARE_COLUMNS).collect())
    points = repartition_deterministically(
        profiles, SHARE_COLUMNS, profile_count
    ).withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    model = KMeans(k=num_segments, seed=seed, weightCol="buyers", tol=1e-3).fit(points)
    return sorted(
        tuple(round(float(share), 9) for share in centroid)
        for centroid in model.clusterCenters()
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Replace the centroids of empty clusters with the profiles farthest from their nearest centroid."""
    while centroids:
        assigned = profiles.withColumn(
            "nearest", _find_nearest_centroid(centroids)
        ).select("nearest.*", *SHARE_COLUMNS)
        non_empty_segments = sorted(
            row.segment for row in assigned.select("segment").distinct().collect()
        )
        if len(non_empty_segments) == num_segments:
            break
        centroids = [centroids[segment] for segment in non_empty_segments]
        farthest = assigned.orderBy(desc("distance"), *SHARE_COLUMNS).first()
        if farthest.distance == 0:
            break
        centroids = sorted(
            [*centroids, tuple(farthest[name] for name in SHARE_COLUMNS)]
        )
    return centroids


def _find_nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and that centroid's index, `segment`."""

    def build_candidate(segment: int, centroid: Centroid) -> Column:
        distance = " + ".join(
            f"pow({name} - {share!r}D, 2)"
            for name, share in zip(SHARE_COLUMNS, centroid)
        )
        return struct(expr(distance).alias("distance"), lit(segment).alias("segment"))

    return array_min(
        array(
            *(
                build_candidate(segment, centroid)
                for segment, centroid in enumerate(centroids)
            )
        )
    )
