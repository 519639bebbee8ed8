"""Fraud screening and analytics for an online shop's orders: one command per job, for any scheduler to call."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartwarden.functions.rules import Policy
from cartwarden.plans import flows, loading, replay, rescoring
from cartwarden.plans.ingest import ingest_feed
from cartwarden.plans.model_checks import run_model_tests, read_latest_results
from cartwarden.plans.models import ModelBuild, build_report
from cartwarden.plans.producer import publish_checkouts
from cartwarden.plans.product_history import ProductHistory
from cartwarden.plans.quality import run_checks
from cartwarden.plans.store_setup import compact_store, set_up_store, build_setup_report
from cartwarden.queries import get_query_registry
from cartwarden.schemas import CHECKOUT_DDL, MASTERS, ORDERS, PRODUCTS, TABLES
from cartwarden.session import build_session
from cartwarden.sources.catalog import Catalog
from cartwarden.sources.jdbc import JdbcDaySource
from cartwarden.sources.model_store import ModelStore
from cartwarden.sources.shop import ShopData, TableSource, stream_parquet
from cartwarden.sources.store import Store
from cartwarden.sources.topics import open_topic
from cartwarden.sources.warehouse import Warehouse
from cartwarden.streaming.consumer import OrderConsumer
from cartwarden.streaming.first_arrivals import RepeatOffenders, SavingsTicker
from cartwarden.streaming.lookups import MasterKeyMonitor
from cartwarden.streaming.monitors import HourlyMonitor
from cartwarden.streaming.publisher import CheckoutPublisher
from cartwarden.streaming.throttle import AlertThrottle

Job = Callable[[SparkSession, Namespace], None]

_MASTERS = {spec.name: spec for spec in MASTERS}
_MONITORS = {
    "hours": HourlyMonitor,
    "savings": SavingsTicker,
    "offenders": RepeatOffenders,
    "throttle": AlertThrottle,
}

_OPTIONS = {
    "store": {"help": "folder of the operational store"},
    "warehouse": {"help": "folder of the warehouse"},
    "models": {"help": "folder of the models' tables"},
    "data": {"help": "folder of shop data, one NAME.parquet per table"},
    "output": {"help": "folder for what the job writes"},
    "table": {"choices": list(_MASTERS)},
    "watcher": {"choices": list(_MONITORS)},
    "feed": {"help": "Parquet file or folder of offered rows"},
    "checkouts": {"help": "Parquet file or folder of checkouts"},
    "topic": {"help": "a folder, or kafka://host:port/name"},
    "progress": {
        "help": "folder of the stream's saved progress; by default inside the output"
    },
    "every": {
        "help": "keep running at this interval, such as '10 seconds'; by default stop when caught up"
    },
    "warehouse-namespace": {"default": "warehouse", "help": "default: %(default)s"},
    "model-namespace": {"default": "analytics", "help": "default: %(default)s"},
    "strict": {
        "action": "store_true",
        "help": "exit with an error if a test of the models fails",
    },
    "sql": {"help": "a query to run against the names"},
    "day": {"type": date.fromisoformat},
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "name": {
        "choices": sorted(get_query_registry()),
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
}


def _build_policy(args: Namespace) -> Policy:
    return Policy(**{limit.name: getattr(args, limit.name) for limit in fields(Policy)})


def _open_daily_source(spark: SparkSession, args: Namespace) -> TableSource:
    return (
        JdbcDaySource(spark, args.store, args.day)
        if args.store.startswith("jdbc:")
        else Store.open(spark, args.store)
    )


def _report_check_results(results: DataFrame) -> None:
    results.show(truncate=False)
    if not results.filter("NOT passed").isEmpty():
        raise SystemExit("some checks failed")


def create_store(spark: SparkSession, args: Namespace) -> None:
    """Create the store's missing tables, and move in the stored_ tables of a data folder if one is given."""
    store = Store(spark, args.store)
    snapshot = args.data and ShopData(spark, args.data)
    set_up_store(store, snapshot)
    build_setup_report(store, snapshot or store).show(truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the store's small files into day partitions and index its keys. Other jobs may keep running."""
    store = Store.open(spark, args.store)
    for name, outcome in compact_store(store).items():
        print(
            f"{name}: {outcome.files_before} files before, {outcome.files_after} after"
        )
    for spec in TABLES:
        for folder in store.table(spec).superseded():
            print(f"superseded: {folder}")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate a feed and add its new rows to a master table."""
    spec = _MASTERS[args.table]
    print(
        ingest_feed(
            Store.open(spark, args.store),
            spec,
            spark.read.schema(spec.feed_ddl).parquet(args.feed),
        )
    )


def track_products(spark: SparkSession, args: Namespace) -> None:
    """Merge a product feed into the history of each product's names, categories and prices."""
    history = ProductHistory(spark, args.output)
    history.start(
        Store.open(spark, args.store).table(PRODUCTS).read().filter("batch_id IS NULL")
    )
    history.merge(spark.read.schema(PRODUCTS.feed_ddl).parquet(args.feed))
    history.read().groupBy("is_current").count().show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Check and price checkouts, send them to a topic, and keep a journal of what became of each."""
    checkouts = spark.read.schema(CHECKOUT_DDL).parquet(args.checkouts)
    store = Store.open(spark, args.store)
    topic = open_topic(spark, args.topic)
    journal = publish_checkouts(
        checkouts, store, topic, args.output, _build_policy(args)
    )
    journal.groupBy("withheld_reason").count().show(truncate=False)


def produce(spark: SparkSession, args: Namespace) -> None:
    """Like publish, but as a stream: only new checkouts are read, against the master tables as they grow."""
    job = CheckoutPublisher(
        Store.open(spark, args.store),
        open_topic(spark, args.topic),
        args.output,
        _build_policy(args),
    )
    checkouts = stream_parquet(spark, args.checkouts, CHECKOUT_DDL)
    job.start(checkouts, every=args.every, progress=args.progress).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Score the messages of a topic into the store, with rejects, log and alerts in the output folder."""
    consumer = OrderConsumer(
        Store.open(spark, args.store), args.output, _build_policy(args)
    )
    consumer.start(
        open_topic(spark, args.topic).stream(), every=args.every, progress=args.progress
    ).awaitTermination()


def replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Mend and store the orders in the quarantine of a stopped consumer's output folder."""
    consumer = OrderConsumer(
        Store.open(spark, args.store), args.output, _build_policy(args)
    )
    replay.replay_rejects(consumer).groupBy("outcome").count().show()


def watch_keys(spark: SparkSession, args: Namespace) -> None:
    """Record the messages of a topic whose user, product or voucher wasn't usable when they arrived."""
    job = MasterKeyMonitor(Store.open(spark, args.store), args.output)
    job.start(
        open_topic(spark, args.topic).stream(), every=args.every, progress=args.progress
    ).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run one of the monitoring jobs on a topic, beside the consumer and with progress of its own."""
    job = _MONITORS[args.watcher](spark, args.output, policy=_build_policy(args))
    messages = open_topic(spark, args.topic).stream(job.needs_total_order)
    job.start(messages, every=args.every, progress=args.progress).awaitTermination()
    job.result().show(truncate=False)


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace one day in the warehouse. The store may also be a jdbc: address."""
    for result in loading.load_day(
        _open_daily_source(spark, args), Warehouse(spark, args.warehouse), args.day
    ):
        print(f"{result.table_name}: {result.message}")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a range of days, by default all."""
    store = Store.open(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    for result in loading.backfill(store, warehouse, args.first_day, args.last_day):
        print(
            f"{result.table_name}: {result.message}; {result.undated_rows} undated rows left behind"
        )


def reload_late(spark: SparkSession, args: Namespace) -> None:
    """Reload the days that have gained rows since they were loaded."""
    store = Store.open(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    for spec in TABLES:
        days = loading.reload_stale_days(store.read(spec), warehouse, spec)
        print(f"{spec.name}: {days.filter('reloaded').count()} days reloaded")


def build_models(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema and the marts from the warehouse, and make them current all at once."""
    build_report(
        ModelBuild(spark, Warehouse(spark, args.warehouse), args.models).run()
    ).show(truncate=False)


def test_models(spark: SparkSession, args: Namespace) -> None:
    """Reconcile store, warehouse and models, write what fails beside the models, and exit with an error if any does."""
    store = Store.open(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    _report_check_results(
        run_model_tests(
            store, warehouse, ModelStore(spark, args.models).read(), args.models
        )
    )


def name_tables(spark: SparkSession, args: Namespace) -> None:
    """Give the warehouse's tables and the models their names in the session's catalog."""
    catalog = Catalog(spark, args.warehouse_namespace, args.model_namespace)
    catalog.name_warehouse(Warehouse(spark, args.warehouse))
    catalog.name_models(ModelStore(spark, args.models))
    if args.sql:
        spark.sql(args.sql).show(truncate=False)


def check(spark: SparkSession, args: Namespace) -> None:
    """Test the stored orders, write those that fail, and exit with an error if there are any."""
    _report_check_results(run_checks(Store.open(spark, args.store), args.output))


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the stored orders with the verdicts of the given limits, and a table of what changed."""
    _, changes = rescoring.rescore(
        Store.open(spark, args.store).read(ORDERS), args.output, _build_policy(args)
    )
    changes.groupBy("old_status", "new_status").count().show(truncate=False)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Load one day, rebuild the models and test them."""
    models = flows.run_nightly_pipeline(
        _open_daily_source(spark, args),
        Warehouse(spark, args.warehouse),
        args.models,
        args.day,
    )
    build_report(models).show(truncate=False)
    if args.strict:
        _report_check_results(read_latest_results(spark, args.models))


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Take a data folder through ingest, consumer and warehouse to the marts."""
    build_report(
        flows.run_end_to_end(
            ShopData(spark, args.data), args.output, _build_policy(args)
        )
    ).show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder, and show its first rows or write all to a new folder."""
    result = get_query_registry()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartwarden", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        job: Job,
        required: Sequence[str],
        optional: Sequence[str] = (),
        with_limits: bool = False,
    ) -> None:
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        for option in (*required, *optional):
            command.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        for limit in fields(Policy) if with_limits else ():
            flag = f"--{limit.name.replace('_', '-')}"
            command.add_argument(
                flag,
                type=limit.type,
                default=limit.default,
                help="default: %(default)s",
            )

    add(create_store, ["store"], ["data"])
    add(compact, ["store"])
    add(ingest, ["store", "table", "feed"])
    add(track_products, ["store", "feed", "output"])
    add(publish, ["checkouts", "store", "topic", "output"], with_limits=True)
    add(
        produce,
        ["checkouts", "store", "topic", "output"],
        ["progress", "every"],
        with_limits=True,
    )
    add(consume, ["topic", "store", "output"], ["progress", "every"], with_limits=True)
    add(replay_rejects, ["store", "output"], with_limits=True)
    add(watch_keys, ["topic", "store", "output"], ["progress", "every"])
    add(watch, ["watcher", "topic", "output"], ["progress", "every"], with_limits=True)
    add(load, ["store", "warehouse", "day"])
    add(backfill, ["store", "warehouse"], ["first-day", "last-day"])
    add(reload_late, ["store", "warehouse"])
    add(build_models, ["warehouse", "models"])
    add(test_models, ["store", "warehouse", "models"])
    add(
        name_tables,
        ["warehouse", "models"],
        ["warehouse-namespace", "model-namespace", "sql"],
    )
    add(check, ["store", "output"])
    add(rescore, ["store", "output"], with_limits=True)
    add(nightly, ["store", "warehouse", "models", "day"], ["strict"])
    add(run_all, ["data", "output"], with_limits=True)
    add(query, ["name", "data"], ["output"])
    commands.choices["query"].epilog = "\n".join(
        f"{name:30}{job.__doc__}" for name, job in get_query_registry().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartwarden").setLevel(logging.INFO)
    args.job(build_session(f"cartwarden {args.job.__name__}"), args)
