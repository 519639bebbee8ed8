"""Account graph analysis. Two accounts are *linked* if they share a mailbox or a rarely used voucher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    substr,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import is_fraud
from cartwarden.functions.text import is_non_empty
from cartwarden.operators.graph import connected_components, find_nearest_sources
from cartwarden.operators.joins import join_aggregate
from cartwarden.reports.accounts import aggregate_account_totals, with_normalized_email
from cartwarden.reports.reviews import join_labels
from cartwarden.workspace import Scratch, materialize

# Voucher codes used by more accounts than this are treated as public and do not create links.
RARE_VOUCHER_MAX_USERS = 5

_USER_NODE_PREFIX = "user:"


def _get_user_voucher_edges(orders: DataFrame) -> DataFrame:
    redemptions = orders.filter(
        col("user_id").isNotNull() & is_non_empty("voucher_code")
    )
    return redemptions.select("user_id", "voucher_code").distinct()


def build_account_links(
    orders: DataFrame, users: DataFrame, max_voucher_users: int = RARE_VOUCHER_MAX_USERS
) -> DataFrame:
    """Return one (user_id, kind, link, lowest_user_id) row per account and shared mailbox or rare voucher.

    Links are stored as membership rows because account pairs would grow quadratically for a widely shared mailbox.
    """
    mailbox_links = with_normalized_email(users).select(
        "user_id", lit("mailbox").alias("kind"), col("mailbox").alias("link")
    )
    voucher_links = (
        _get_user_voucher_edges(orders)
        .join(users.select("user_id"), "user_id")
        .select(
            "user_id", lit("voucher").alias("kind"), col("voucher_code").alias("link")
        )
    )
    members = materialize(mailbox_links.unionByName(voucher_links), "members")
    shared_links = (
        members.groupBy("kind", "link")
        .agg(count("*").alias("accounts"), F.min("user_id").alias("lowest_user_id"))
        .filter(
            (col("accounts") >= 2)
            & ((col("kind") == "mailbox") | (col("accounts") <= max_voucher_users))
        )
    )
    return join_aggregate(members, shared_links, ["kind", "link"]).select(
        *members.columns, "lowest_user_id"
    )


def find_fraud_rings(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return each linked account with the ID, size and fraud totals of its ring (connected component)."""
    star_edges = build_account_links(orders, users).select(
        col("user_id").alias("a"), col("lowest_user_id").alias("b")
    )
    members = connected_components(star_edges).withColumnRenamed("node", "user_id")
    ring_totals = (
        members.join(
            aggregate_account_totals(orders.filter(is_fraud())), "user_id", "left"
        )
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            count("*").alias("ring_size"),
            total("fraud_cases").alias("ring_fraud_cases"),
            total("fraud_amount").alias("ring_fraud_amount"),
        )
    )
    return join_aggregate(members, ring_totals, "component").drop("component")


def compute_distance_to_fraud(
    orders: DataFrame, users: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each account's nearest account with confirmed fraud and the shortest-path distance in links.

    Accounts with no path to confirmed fraud are omitted.
    """
    fraud_users = (
        join_labels(orders, reviews)
        .filter("confirmed")
        .select("user_id")
        .distinct()
        .join(users, "user_id")
    )
    user_node = concat(lit(_USER_NODE_PREFIX), "user_id")
    # The graph is bipartite (accounts and links are both nodes), so linked accounts are two hops apart.
    edges = build_account_links(orders, users).select(
        user_node.alias("a"), concat_ws(":", "kind", "link").alias("b")
    )
    distances = find_nearest_sources(edges, fraud_users.select(user_node.alias("node")))
    user_id_start = lit(len(_USER_NODE_PREFIX) + 1)
    return distances.filter(col("node").startswith(_USER_NODE_PREFIX)).select(
        substr("node", user_id_start).alias("user_id"),
        expr("hops div 2").cast("int").alias("hops"),
        substr("source", user_id_start).alias("nearest_user_id"),
    )


def propagate_risk(
    orders: DataFrame, iterations: int = 10, base_weight: float = 0.5
) -> DataFrame:
    """Return each user's own fraud rate and their risk score after propagation over the user-voucher graph.

    Each iteration assigns every voucher the mean risk of its users, then updates each user's risk to a weighted
    average of their own fraud rate (weighted by `base_weight`) and the mean risk of their vouchers.
    """
    fraud_rate = avg(is_fraud().cast("int")).alias("own_risk")
    with Scratch(orders.sparkSession) as scratch:
        base_risks = scratch.keep(
            orders.filter(col("user_id").isNotNull()).groupBy("user_id").agg(fraud_rate)
        )
        edges = scratch.keep(
            _get_user_voucher_edges(orders).join(base_risks, "user_id")
        )

        edge_risks = edges.withColumnRenamed("own_risk", "risk")
        user_risks = base_risks.select("user_id", col("own_risk").alias("risk"))
        for _ in range(iterations):
            voucher_risks = scratch.keep(
                edge_risks.groupBy("voucher_code").agg(avg("risk").alias("risk"))
            )
            weighted_risk = base_weight * F.max("own_risk") + (1 - base_weight) * avg(
                "risk"
            )
            user_risks = (
                edges.join(voucher_risks, "voucher_code")
                .groupBy("user_id")
                .agg(weighted_risk.alias("risk"))
            )
            edge_risks = join_aggregate(edges, user_risks, "user_id")
        final_risk = coalesce("risk", "own_risk").alias("spread_risk")
        return materialize(
            base_risks.join(user_risks, "user_id", "left").select(
                *base_risks.columns, final_risk
            ),
            "spread-risk",
        )
