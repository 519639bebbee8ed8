"""End-to-end tests that run CLI commands in the order a scheduler would."""

import pytest

from cartwarden.cli import main
from cartwarden.queries import load_sql_definition
from cartwarden.sources.model_store import ModelStore
from cartwarden.sources.tables import MissingTableError
from tests.support import assert_matches_sql, fetch_rows, tuples


def run(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_end_to_end_from_checkouts_to_marts(spark, sample_root, tmp_path, capsys):
    data_dir = sample_root / "sf0.001"
    store, topic, warehouse, models = (
        tmp_path / name for name in ("store", "topic", "warehouse", "models")
    )

    run("create-store", store=store, data=data_dir)
    run("backfill", store=store, warehouse=warehouse, last_day="2025-02-26")
    run("load", store=store, warehouse=warehouse, day="2025-02-27")
    run("nightly", store=store, warehouse=warehouse, models=models, day="2025-02-28")
    for _ in range(2):
        run(
            "publish",
            checkouts=data_dir / "checkouts.parquet",
            store=store,
            topic=topic,
            output=tmp_path / "producer",
        )
        run(
            "consume",
            topic=topic,
            store=store,
            output=tmp_path / "consumer",
            progress=tmp_path / "progress",
        )
    run("ingest", store=store, table="users", feed=data_dir / "user_feed.parquet")
    run(
        "track-products",
        store=store,
        feed=data_dir / "product_feed.parquet",
        output=tmp_path,
    )
    run("replay-rejects", store=store, output=tmp_path / "consumer")
    run("compact", store=store)
    run("reload-late", store=store, warehouse=warehouse)
    run("build-models", warehouse=warehouse, models=models)
    run("name-tables", warehouse=warehouse, models=models)

    published_sql = load_sql_definition("publish_orders")
    dated_orders_sql = (
        "SELECT order_id FROM stored_orders WHERE created_date IS NOT NULL"
    )
    expected_sql = f"{dated_orders_sql} UNION SELECT order_id FROM ({published_sql})"
    assert tuples(spark.table("analytics.fact_orders"), "order_id") == sorted(
        fetch_rows(data_dir, expected_sql)
    )
    assert spark.read.parquet(f"{tmp_path}/consumer/log").count() == len(
        fetch_rows(data_dir, published_sql)
    )
    assert "undated rows left behind" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="checks failed"):
        run("check", store=store, output=tmp_path / "checks")
    with pytest.raises(SystemExit, match="checks failed"):
        run("test-models", store=store, warehouse=warehouse, models=models)

    live_dir = tmp_path / "live"
    run(
        "produce",
        checkouts=data_dir / "checkouts.parquet",
        store=store,
        topic=live_dir / "topic",
        output=live_dir / "producer",
    )
    run("watch-keys", topic=live_dir / "topic", store=store, output=live_dir)
    assert spark.read.parquet(f"{live_dir}/topic").count() >= len(
        fetch_rows(data_dir, published_sql)
    )
    assert spark.read.parquet(f"{live_dir}/violations").isEmpty()


def test_strict_nightly_run_exits_on_failed_checks_and_keeps_models(
    spark, awkward_shop, tmp_path
):
    paths = {name: tmp_path / name for name in ("store", "warehouse", "models")}
    run("create-store", store=paths["store"], data=awkward_shop)
    # Only one day is loaded, so the store's remaining rows are missing from the warehouse.
    with pytest.raises(SystemExit, match="checks failed"):
        main(
            [
                "nightly",
                "--strict",
                "--day=2025-02-28",
                *(f"--{name}={path}" for name, path in paths.items()),
            ]
        )
    assert "fact_orders" in ModelStore(spark, str(paths["models"])).read()


def test_cli_options_override_policy_defaults(spark, sample_root, tmp_path):
    run(
        "run-all", data=sample_root / "sf0.001", output=tmp_path, home_country="nowhere"
    )
    alerts, log = (
        spark.read.parquet(f"{tmp_path}/consumer/{name}") for name in ("alerts", "log")
    )
    assert alerts.count() == log.count() > 0

    run("rescore", store=tmp_path / "store", output=tmp_path, home_country="nowhere")
    assert tuples(
        spark.read.parquet(f"{tmp_path}/rescored_orders").select("status").distinct()
    ) == [("frauds",)]


def test_watch_command_detects_repeat_offenders_from_topic(
    spark, awkward_shop, tmp_path
):
    run(
        "watch",
        watcher="offenders",
        topic=f"{awkward_shop}/order_messages.parquet",
        output=tmp_path,
    )
    watch_list = spark.read.parquet(f"{tmp_path}/watch_list").drop("commit")
    assert_matches_sql(watch_list, "stream_repeat_offenders", awkward_shop)


def test_query_command_runs_query_by_name(spark, sample_shop, tmp_path):
    run("query", name="fraud_by_category", data=sample_shop, output=tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), "fraud_by_category", sample_shop
    )


def test_nonexistent_store_path_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError):
        run(
            "load",
            store=tmp_path / "stroe",
            warehouse=tmp_path / "warehouse",
            day="2025-02-27",
        )
