"""Schema definitions for the shop's tables, feeds and messages.

Monetary amounts are whole rupiah stored as 64-bit integers. Operational timestamps have no time zone.
"""

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    sql_type: str
    max_length: int | None = None


def to_ddl(fields: tuple[Field, ...] | list[Field]) -> str:
    return ", ".join(f"{field.name} {field.sql_type}" for field in fields)


FEED_LINEAGE = (Field("batch_id", "bigint"), Field("loaded_at", "timestamp_ntz"))
MESSAGE_LINEAGE = (Field("arrival_seq", "bigint"), Field("reasons", "string"))


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table in the operational store. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    # Lineage columns; null for rows that predate the ingestion jobs.
    lineage: tuple[Field, ...] = FEED_LINEAGE
    # The monetary column that load reports sum as a control total.
    value_column: str | None = None
    # Whether created_date is set at load time rather than supplied by the feed.
    stamped_at_load: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return to_ddl(self.fields)

    @property
    def offered_fields(self) -> list[Field]:
        """The fields supplied by the feed, all of which arrive as strings."""
        return [
            field
            for field in self.fields
            if not (self.stamped_at_load and field.name == "created_date")
        ]

    @property
    def feed_ddl(self) -> str:
        string_fields = [Field(field.name, "string") for field in self.offered_fields]
        return to_ddl([Field("feed_seq", "bigint"), *FEED_LINEAGE, *string_fields])


USERS = TableSpec(
    "users",
    (
        Field("user_id", "string", 50),
        Field("name", "string", 100),
        Field("email", "string", 100),
        Field("created_date", "timestamp_ntz"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", "string", 50),
        Field("product_name", "string", 100),
        Field("category", "string", 50),
        Field("price", "bigint"),
        Field("created_date", "timestamp_ntz"),
    ),
    value_column="price",
)

VOUCHERS = TableSpec(
    "vouchers",
    (
        Field("voucher_code", "string", 50),
        Field("voucher_name", "string", 100),
        Field("discount_type", "string", 20),
        Field("discount_value", "bigint"),
        Field("valid_until", "date"),
        Field("created_date", "timestamp_ntz"),
    ),
    value_column="discount_value",
    stamped_at_load=True,
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", "string", 50),
        Field("user_id", "string", 50),
        Field("product_id", "string", 50),
        Field("quantity", "bigint"),
        Field("amount", "bigint"),
        Field("voucher_code", "string", 50),
        Field("country", "string", 50),
        Field("created_date", "timestamp_ntz"),
        Field("status", "string", 20),
    ),
    lineage=MESSAGE_LINEAGE,
    value_column="amount",
)

MASTERS = (USERS, PRODUCTS, VOUCHERS)
TABLES = (*MASTERS, ORDERS)

# The models' source tables and their staging columns, excluding the timestamp. Vouchers are not modelled.
STAGED_COLUMNS = {
    USERS: ("user_id", "name", "email"),
    PRODUCTS: ("product_id", "product_name", "category", "price"),
    ORDERS: (
        "order_id",
        "user_id",
        "product_id",
        "quantity",
        "amount",
        "status",
        "country",
    ),
}

# Order messages have no status field; the consumer assigns it.
ORDER_FIELDS = tuple(field for field in ORDERS.fields if field.name != "status")
ORDER_COLUMNS = [field.name for field in ORDER_FIELDS]

MESSAGE_DDL = "arrival_seq bigint, received_at timestamp_ntz, value string"
REVIEW_DDL = (
    "review_id bigint, order_id string, outcome string, reviewed_at timestamp_ntz"
)
CHECKOUT_DDL = (
    "checkout_seq bigint, order_id string, user_id string, product_id string, quantity bigint, "
    "base_price bigint, voucher_code string, country string, created_date timestamp_ntz"
)
