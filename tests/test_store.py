"""Tests for tables, the store and feed ingestion: first-write-wins inserts, idempotency and atomic commits."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cartwarden import files
from cartwarden.plans.ingest import IngestCounts, ingest_feed, get_quarantine_table
from cartwarden.plans.product_history import ProductHistory
from cartwarden.plans.store_setup import set_up_store, build_setup_report
from cartwarden.schemas import PRODUCTS, TABLES, USERS, VOUCHERS
from cartwarden.sources.shop import ShopData
from cartwarden.sources.store import Store
from cartwarden.sources.tables import (
    AppendTable,
    DuplicateKeyError,
    MissingTableError,
    UpsertTable,
)
from tests.support import NOON, list_data_files, make_df, tuples


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def make_feed_row(feed_seq: int, batch_id: int, **fields) -> dict:
    return {"feed_seq": feed_seq, "batch_id": batch_id, "loaded_at": NOON, **fields}


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('last row')) AS id"
            ),
            "a",
        )
    assert (
        table.commits() == []
        and table.read().isEmpty()
        and not list_data_files(tmp_path)
    )

    table.append(spark.range(2), "a")
    assert tuples(table.append(spark.range(50), "a")) == [(0,), (1,)]
    table.append(spark.range(2, 3), "b")
    assert (table.commits(), table.read().count(), tuples(table.read_without("a"))) == (
        ["a", "b"],
        3,
        [(2,)],
    )


def test_failed_commit_removes_staging_directory(spark, tmp_path):
    with pytest.raises(InterruptedError), files.committing(
        spark, str(tmp_path), "table"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    ddl = "key string, value bigint"
    table = UpsertTable(spark, str(tmp_path), ddl, ["key"], snapshot_every=3)
    expected = {}
    for version, keys in enumerate(
        [["a", "b"], [None], ["a"], ["c", None], [], ["b"], ["d"], ["a"]]
    ):
        for value in (version, -1):
            table.upsert(
                make_df(spark, [{"key": key, "value": value} for key in keys], ddl),
                f"commit-{version}",
            )
        expected |= dict.fromkeys(keys, version)
        assert dict(table.read().collect()) == expected and table.read().count() == len(
            expected
        )
    lookup_keys_df = make_df(spark, [{"key": key} for key in (None, "a", "z")], ddl)
    assert tuples(table.read(matching=lookup_keys_df)) == [(None, 3), ("a", 7)]


def test_store_setup_creates_empty_tables_with_expected_schemas(spark, store):
    with pytest.raises(MissingTableError):
        Store.open(spark, store.root)
    set_up_store(store)
    for spec in TABLES:
        stored_df = spark.read.parquet(Store.open(spark, store.root).table(spec).path)
        assert stored_df.isEmpty()
        assert stored_df.dtypes[: len(spec.fields)] == [
            (field.name, field.sql_type) for field in spec.fields
        ]


def test_store_setup_is_idempotent(spark, store, awkward_shop, tmp_path):
    set_up_store(store, ShopData(spark, awkward_shop))
    files_before = list_data_files(tmp_path)
    set_up_store(store, ShopData(spark, awkward_shop))
    assert list_data_files(tmp_path) == files_before


def test_store_setup_seeds_only_newly_created_tables(spark, store, awkward_shop):
    shop = ShopData(spark, awkward_shop)
    ingest_feed(
        store,
        USERS,
        make_df(spark, [make_feed_row(1, 1, user_id="own")], USERS.feed_ddl),
    )
    set_up_store(store, shop)
    assert (
        tuples(store.read(USERS), "user_id") == [("own",)]
        and not store.read(PRODUCTS).isEmpty()
    )
    columns_by_table = dict(
        tuples(build_setup_report(store, shop), "table_name", "column_names")
    )
    assert (
        columns_by_table["users"]
        == "user_id, name, email, created_date, batch_id, loaded_at"
    )


def test_insert_enforces_primary_key_and_length_constraints(spark, store):
    def insert_users(*rows: tuple) -> None:
        feed_rows = [
            make_feed_row(feed_seq, 1, user_id=key, name=name)
            for feed_seq, key, name in rows
        ]
        users_df = make_df(spark, feed_rows, USERS.feed_ddl).withColumn(
            "created_date", col("loaded_at")
        )
        store.insert(USERS, users_df, "feed_seq")

    insert_users(
        (2, "U1", "second"),
        (1, "U1", "first"),
        (3, None, "keyless"),
        (4, "U2", "n" * 101),
        (5, "U2", "n" * 100),
    )
    insert_users((0, "U1", "later offer"), (1, "u1", None))
    assert tuples(store.read(USERS), "user_id", "name") == [
        ("U1", "first"),
        ("U2", "n" * 100),
        ("u1", None),
    ]


def test_insert_without_ordering_column_raises_on_duplicate_keys(spark, store):
    with pytest.raises(DuplicateKeyError, match="U2"):
        store.insert(
            USERS,
            make_df(spark, [{"user_id": key} for key in ("U1", "U2", "U2")], USERS.ddl),
            order=None,
        )
    assert store.read(USERS).isEmpty()


def test_invalid_row_quarantines_its_batch_and_rerun_is_idempotent(spark, store):
    rows = [
        make_feed_row(1, 1, product_id="P1", price="5"),
        make_feed_row(2, 1, product_id="P2", price="12.7"),
        make_feed_row(3, 2, product_id="P1", price=" 7 "),
        make_feed_row(4, 2, product_id="P1", price="9"),
    ]
    feed_df = make_df(spark, rows + rows[:1], PRODUCTS.feed_ddl)
    for inserted_rows in (1, 0):
        assert ingest_feed(store, PRODUCTS, feed_df) == IngestCounts(
            "products", 5, 3, inserted_rows
        )
        assert tuples(
            store.table(PRODUCTS).read(), "product_id", "price", "batch_id"
        ) == [("P1", 7, 2)]
        reason = "row 2: price is unreadable"
        quarantined_rows = tuples(
            get_quarantine_table(store, PRODUCTS).read(), "feed_seq", "price", "reason"
        )
        assert quarantined_rows == [(1, "5", reason), (2, "12.7", reason)]


def test_voucher_ingest_uses_load_time_and_preserves_local_expiry_date(spark, store):
    feed_df = make_df(
        spark,
        [
            make_feed_row(
                1, 1, voucher_code="V1", valid_until="2025-04-01T02:00:00+07:00"
            )
        ],
        VOUCHERS.feed_ddl,
    )
    ingest_feed(store, VOUCHERS, feed_df)
    assert tuples(store.read(VOUCHERS), "valid_until", "created_date") == [
        (date(2025, 4, 1), NOON)
    ]


def test_product_history_merge_is_incremental_and_idempotent(spark, tmp_path):
    prices = ["1", "2", "2", None, None, "1"]
    feed_rows = [
        make_feed_row(n, n // 2, product_id="P1", price=price)
        for n, price in enumerate(prices)
    ]
    feed_df = make_df(spark, feed_rows, PRODUCTS.feed_ddl)
    history = ProductHistory(spark, str(tmp_path))
    for batch_filter in ("batch_id = 0", "batch_id <= 1", "batch_id = 2"):
        history.start(make_df(spark, [{"product_id": "P1", "price": 1}], PRODUCTS.ddl))
        history.merge(feed_df.filter(batch_filter))
    expected = [
        (1, 1, NOON, False),
        (2, 2, NOON, False),
        (3, None, NOON, False),
        (4, 1, None, True),
    ]
    assert (
        tuples(history.read(), "version", "price", "valid_to", "is_current") == expected
    )

    files_before = list_data_files(tmp_path)
    history.merge(feed_df)
    assert list_data_files(tmp_path) == files_before
