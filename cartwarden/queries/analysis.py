"""Reports for the fraud team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from cartwarden.files import overwrite_table
from cartwarden.operators.bloom import BloomTable
from cartwarden.plans import marts
from cartwarden.reports import (
    accounts,
    behaviour,
    dashboard,
    deliveries,
    networks,
    reviews,
    rule_tuning,
    sketches,
    vouchers,
)
from cartwarden.sources.shop import ShopData
from cartwarden.workspace import new_work_dir


def fraud_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraud orders, enriched with user and product details."""
    shop = ShopData(spark, data_dir)
    return dashboard.get_fraud_cases(shop.orders(), shop.users(), shop.products())


def fraud_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate savings, revenue and fraud cases by order day. Undated orders are grouped under null."""
    return marts.summarize_savings(
        ShopData(spark, data_dir).orders(), to_date("created_date").alias("order_day")
    )


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories targeted by fraud, with their fraud rates."""
    shop = ShopData(spark, data_dir)
    return marts.compute_fraud_rates(
        marts.count_cases_by_product_attributes(
            shop.orders(), shop.products(), ["category"]
        )
    )


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by month, category and country, with all subtotals."""
    shop = ShopData(spark, data_dir)
    return dashboard.build_fraud_cube(shop.orders(), shop.products())


def fraud_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by day of week and hour."""
    return dashboard.build_hourly_heatmap(ShopData(spark, data_dir).orders())


def fraud_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day fraud trend and cumulative savings per country, filling in missing dates."""
    return dashboard.compute_rolling_trend(ShopData(spark, data_dir).orders())


def fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a product's fraud count spiked relative to the previous two weeks."""
    return dashboard.detect_fraud_spikes(ShopData(spark, data_dir).orders())


def top_fraud_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most targeted by fraud per week and category."""
    shop = ShopData(spark, data_dir)
    return dashboard.rank_weekly_fraud_products(shop.orders(), shop.products())


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile for each account."""
    shop = ShopData(spark, data_dir)
    return accounts.build_risk_profiles(shop.orders(), shop.users())


def account_age_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by weekly sign-up cohort and account age."""
    shop = ShopData(spark, data_dir)
    return accounts.build_signup_cohorts(shop.orders(), shop.users())


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mailboxes shared by multiple accounts, with their combined fraud totals."""
    shop = ShopData(spark, data_dir)
    return accounts.find_shared_mailboxes(shop.orders(), shop.users())


def voucher_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage and abuse per voucher code."""
    shop = ShopData(spark, data_dir)
    return vouchers.summarize_voucher_usage(shop.orders(), shop.vouchers())


def voucher_discount_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flat discount applied at checkout with the discount in each voucher's terms."""
    shop = ShopData(spark, data_dir)
    return vouchers.compute_discount_gap(shop.checkouts(), shop.vouchers())


def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its user's activity over the preceding hour and day."""
    return behaviour.compute_order_velocity(ShopData(spark, data_dir).orders())


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed within an hour of the user's previous order but from a different country."""
    return behaviour.find_country_hops(ShopData(spark, data_dir).orders())


def split_night_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who split a purchase to stay below the night-time thresholds."""
    return behaviour.find_split_night_orders(ShopData(spark, data_dir).orders())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced at less than half or more than twice the product's median price."""
    return behaviour.find_price_outliers(ShopData(spark, data_dir).orders())


def message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages with their processing outcomes per arrival day."""
    shop = ShopData(spark, data_dir)
    return deliveries.reconcile_messages(shop.messages(), shop.orders())


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are dropped because a different order already has the same id."""
    shop = ShopData(spark, data_dir)
    return deliveries.find_id_collisions(shop.messages(), shop.orders())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late or early each day's orders arrived, and how many missed their daily load."""
    return deliveries.compute_arrival_lateness(ShopData(spark, data_dir).messages())


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current rules on each stored order and return the flags and reasons."""
    return rule_tuning.compute_rule_flags(ShopData(spark, data_dir).orders())


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the rules fire alone and together."""
    return rule_tuning.compute_rule_overlap(ShopData(spark, data_dir).orders())


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's true positives, false positives and false negatives on reviewed orders."""
    shop = ShopData(spark, data_dir)
    return rule_tuning.evaluate_rule_precision(shop.orders(), shop.reviews())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 81 combinations of rule thresholds."""
    return rule_tuning.sweep_thresholds(ShopData(spark, data_dir).orders())


def prescreen_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily agreement between the producer's prescreen flag and the consumer's verdict."""
    return rule_tuning.compute_prescreen_agreement(
        ShopData(spark, data_dir).checkouts()
    )


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations among confirmed fraud orders."""
    shop = ShopData(spark, data_dir)
    return rule_tuning.find_frequent_patterns(
        shop.orders(), shop.products(), shop.reviews()
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 unreviewed orders per day and verdict, with sampling weights for estimating totals."""
    shop = ShopData(spark, data_dir)
    return reviews.sample_unreviewed_orders(shop.orders(), shop.reviews())


def account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links used to detect fraud rings: each mailbox or rare voucher an account shares with another."""
    shop = ShopData(spark, data_dir)
    return networks.build_account_links(shop.orders(), shop.users())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared mailboxes and rarely used vouchers."""
    shop = ShopData(spark, data_dir)
    return networks.find_fraud_rings(shop.orders(), shop.users())


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each account to an account with confirmed fraud."""
    shop = ShopData(spark, data_dir)
    return networks.compute_distance_to_fraud(
        shop.orders(), shop.users(), shop.reviews()
    )


def voucher_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fraud risk after propagation through shared vouchers."""
    return networks.propagate_risk(ShopData(spark, data_dir).orders())


def approx_fraud_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of buyers and fraud users, and use them to estimate daily and weekly distinct counts."""
    daily_sketches_df = sketches.build_daily_user_sketches(
        ShopData(spark, data_dir).orders()
    )
    return sketches.estimate_distinct_users(
        overwrite_table(
            daily_sketches_df, new_work_dir(spark, "sketches"), "daily_users"
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category, separately for night-time and daytime orders."""
    shop = ShopData(spark, data_dir)
    return sketches.estimate_amount_quantiles(shop.orders(), shop.products())


def approx_fraud_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products and vouchers that account for a large share of all fraud."""
    return sketches.find_heavy_hitters(ShopData(spark, data_dir).orders())


def known_order_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of stored order ids, and probe it to identify checkouts that are definitely new."""
    shop = ShopData(spark, data_dir)
    bloom_filter = BloomTable.build(
        shop.orders(), "order_id", new_work_dir(spark, "stored-ids")
    )
    return bloom_filter.probe(
        shop.checkouts().select("checkout_seq", "order_id"), "order_id", "maybe_stored"
    )
