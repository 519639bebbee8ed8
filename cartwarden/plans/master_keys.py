"""Referential integrity checks for orders: the user and product must exist, and any voucher must exist and be active."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_date

from cartwarden.functions.text import null_as_false, is_non_empty
from cartwarden.schemas import MASTERS, PRODUCTS, USERS, VOUCHERS, TableSpec
from cartwarden.sources.shop import TableSource

VIOLATION_FLAGS = (
    "unknown_user",
    "unknown_product",
    "unknown_voucher",
    "inactive_voucher",
)


def filter_active_vouchers(vouchers: DataFrame, day: date) -> DataFrame:
    """Return the vouchers active on `day`. The expiry date is inclusive; vouchers with a null expiry are excluded."""
    return vouchers.filter(col("valid_until") >= day)


def get_valid_master_keys(masters: TableSource, day: date) -> DataFrame:
    """Return every master key that a new order may reference on `day`, as (kind, key_value, valid_until)."""

    def select_keys(
        kind: str, df: DataFrame, key_column: str, valid_until: Column
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            col(key_column).alias("key_value"),
            valid_until.alias("valid_until"),
        )

    no_expiry = lit(None).cast("date")
    active_vouchers = filter_active_vouchers(masters.read(VOUCHERS), day)
    return (
        select_keys("user", masters.read(USERS), "user_id", no_expiry)
        .unionByName(
            select_keys("product", masters.read(PRODUCTS), "product_id", no_expiry)
        )
        .unionByName(
            select_keys("voucher", active_vouchers, "voucher_code", col("valid_until"))
        )
    )


def has_any_violation() -> Column:
    return reduce(or_, map(col, VIOLATION_FLAGS))


def with_violation_flags(orders: DataFrame, masters: TableSource) -> DataFrame:
    """Add the four non-null violation flags. Orders without a voucher pass the voucher checks."""
    master_dfs = {
        spec: masters.read(spec).withColumn("loaded_at", lit(None)) for spec in MASTERS
    }
    return with_violation_flags_as_of(orders, master_dfs, lit(None))


def with_violation_flags_as_of(
    orders: DataFrame, masters: Mapping[TableSpec, DataFrame], as_of: Column
) -> DataFrame:
    """Add point-in-time violation flags, treating master rows with `loaded_at` after `as_of` as missing."""
    has_voucher = is_non_empty("voucher_code")

    def join_master(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
        master_struct = struct("loaded_at", *extra_columns).alias(spec.name)
        return df.join(masters[spec].select(spec.key, master_struct), spec.key, "left")

    # Most orders have no voucher. They bypass the voucher join to avoid skew on the null or empty join key.
    voucher_orders = join_master(
        orders.filter(col("voucher_code") != ""), VOUCHERS, "valid_until"
    )
    all_orders = voucher_orders.unionByName(
        orders.filter(~has_voucher), allowMissingColumns=True
    )
    joined_df = join_master(join_master(all_orders, USERS), PRODUCTS)

    def exists_in(table_name: str) -> Column:
        return col(table_name).isNotNull() & ~null_as_false(
            col(table_name)["loaded_at"] > as_of
        )

    is_active = null_as_false(col("vouchers.valid_until") >= to_date("created_date"))
    return joined_df.select(
        *orders.columns,
        (~exists_in("users")).alias("unknown_user"),
        (~exists_in("products")).alias("unknown_product"),
        (has_voucher & ~exists_in("vouchers")).alias("unknown_voucher"),
        (has_voucher & exists_in("vouchers") & ~is_active).alias("inactive_voucher"),
    )
