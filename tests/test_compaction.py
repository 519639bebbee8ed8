"""Test that compaction preserves rows, enables pruning by day and key, and tolerates concurrent writes."""

from datetime import timedelta
from pathlib import Path

import pytest

from cartwarden import files
from cartwarden.plans import loading
from cartwarden.plans.store_setup import compact_store, set_up_store
from cartwarden.schemas import ORDERS
from cartwarden.sources.compacting import CompactingTable, Compaction
from cartwarden.sources.key_index import KEYS_PER_BUCKET_SETTING
from cartwarden.sources.store import Store
from cartwarden.sources.warehouse import Warehouse
from tests.support import NOON, list_data_files, make_df, order, settings, tuples

NEXT_NOON = NOON + timedelta(days=1)


def insert(store: Store, *orders: dict) -> list[tuple]:
    df = make_df(
        store.spark,
        [row | {"arrival_seq": 1} for row in orders],
        f"{ORDERS.ddl}, arrival_seq bigint",
    )
    return tuples(store.insert(ORDERS, df, "arrival_seq"), "order_id")


def corrupt_files(paths) -> None:
    """Deliberately corrupt the given files so that any job that reads one fails."""
    for path in paths:
        path.write_bytes(b"not Parquet")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "store"))
    set_up_store(store)
    for n in range(3):
        insert(
            store,
            *(order(f"{n} {ts}", created_date=ts) for ts in (NOON, NEXT_NOON, None)),
        )
    return store


def test_compaction_writes_one_file_per_day_and_is_idempotent(store, tmp_path):
    orders = store.table(ORDERS)
    rows_before = tuples(orders.read())
    pre_compaction_df = orders.read()
    stats = compact_store(store)["orders"]
    assert stats.files_before > 3 and stats[1:] == (3, 9)
    assert tuples(orders.read()) == tuples(pre_compaction_df) == rows_before

    assert insert(store, order("0 None", created_date=NEXT_NOON)) == []
    files_before = list_data_files(tmp_path)
    assert (
        orders.compact().rewritten_rows == 0
        and list_data_files(tmp_path) == files_before
    )


def test_load_day_reads_only_target_partition(spark, store, tmp_path):
    store.table(ORDERS).compact()
    corrupt_files(
        path
        for path in list_data_files(tmp_path / "store/orders")
        if "created_day=2025-03-02" in str(path)
    )
    corrupt_files(
        path
        for directory in store.table(ORDERS).superseded()
        for path in list_data_files(Path(directory))
    )
    assert (
        loading.load_day(store, Warehouse(spark, f"{tmp_path}/warehouse"), NOON.date())[
            -1
        ].loaded_rows
        == 3
    )


def test_compaction_rolls_back_on_failure_and_allows_concurrent_inserts(
    store, tmp_path, monkeypatch
):
    orders = store.table(ORDERS)
    write_text = files.write_text

    def insert_before_commit(*args):
        assert (
            insert(store, order("meanwhile")) == [("meanwhile",)]
            and orders.read().count() == 10
        )
        write_text(*args)

    files_before = list_data_files(tmp_path)
    monkeypatch.setattr(files, "write_text", None)
    with pytest.raises(TypeError):
        orders.compact()
    assert list_data_files(tmp_path) == files_before and orders.read().count() == 9

    monkeypatch.setattr(files, "write_text", insert_before_commit)
    assert orders.compact().rewritten_rows == 9 and orders.read().count() == 10
    assert insert(store, order("meanwhile"), order(f"1 {NOON}"), order("new")) == [
        ("new",)
    ]


def test_small_batch_reads_only_matching_index_buckets(spark, tmp_path):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).selectExpr("string(id) AS id")

    table = CompactingTable(spark, str(tmp_path), "id string", "id")
    table.append(make_ids_df(0, 50_000))
    with settings(spark, {KEYS_PER_BUCKET_SETTING: 1000}):
        table.compact()
    with table.unseen(make_ids_df(0, 60_000), "id") as new_ids_df:
        assert tuples(new_ids_df) == tuples(make_ids_df(50_000, 60_000))

    (index_dir,) = tmp_path.glob("_compacted/*/index")
    num_blocks = spark.read.parquet(f"{index_dir}/filter").count()
    buckets = make_ids_df(49_998, 50_003).selectExpr(
        f"pmod(xxhash64(id), {num_blocks}) % 50"
    )
    matching_partitions = {f"bucket={bucket}" for (bucket,) in buckets.collect()}
    assert len(list(index_dir.glob("keys/bucket=*"))) == 50
    corrupt_files(
        path
        for path in list_data_files(tmp_path)
        if path.parent.name not in matching_partitions
    )
    with table.unseen(make_ids_df(49_998, 50_003), "id") as new_ids_df:
        assert tuples(new_ids_df) == tuples(make_ids_df(50_000, 50_003))
        assert sum("/keys/" in path for path in new_ids_df.inputFiles()) <= 2


def test_auto_compaction_limits_run_count_and_write_amplification(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path), "id bigint", "id", compact_after=1)
    table.append(spark.range(100))
    for end in range(101, 106):
        assert tuples(table.insert_new(spark.range(end), "id", order=None)) == [
            (end - 1,)
        ]
    assert table.compact() == Compaction(3, 3, 1)
    assert f"{tmp_path}/_compacted/0000000000" not in table.superseded()
    corrupt_files(
        path
        for directory in table.superseded()
        for path in list_data_files(Path(directory))
    )
    assert tuples(table.read()) == tuples(spark.range(105))
