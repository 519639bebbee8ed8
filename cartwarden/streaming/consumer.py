"""The order consumer, plus standalone jobs for its individual outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from cartwarden.functions.notices import (
    alert_payload,
    alert_title,
    format_decision_line,
)
from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud
from cartwarden.plans.messages import (
    parse_and_validate_messages,
    get_rejected_messages,
    score,
    get_valid_orders,
    with_verdict,
)
from cartwarden.schemas import ORDERS
from cartwarden.session import cached, run_concurrently
from cartwarden.sources.store import Store
from cartwarden.sources.tables import AppendTable
from cartwarden.streaming.job import InOrderJob, StreamJob

REJECT_DDL = "arrival_seq bigint, value string, reason string"
LOG_DDL = "arrival_seq bigint, order_id string, line string"
ALERT_DDL = "arrival_seq bigint, user_id string, title string, amount_text string, reasons string, payload string"


def to_alerts(scored_orders: DataFrame) -> DataFrame:
    """Build one alert per message flagged as fraud. A redelivered order produces another alert."""
    return scored_orders.filter(is_fraud()).withColumns(
        {"title": alert_title(), "payload": alert_payload()}
    )


def to_log_lines(scored_orders: DataFrame) -> DataFrame:
    return scored_orders.withColumn("line", format_decision_line())


class OrderConsumer(InOrderJob):
    """Quarantine invalid messages, score and log valid ones, alert on fraud, and store deduplicated orders.

    Alerts are written to an outbox table. The owner of the chat channel is responsible for delivering them.
    """

    def __init__(self, store: Store, root: str, policy: Policy = DEFAULT_POLICY):
        super().__init__(store.spark, root, policy)
        self.store = store
        self.rejects = AppendTable(self.spark, f"{root}/rejects", REJECT_DDL)
        self.log = AppendTable(self.spark, f"{root}/log", LOG_DDL)
        self.alerts = AppendTable(self.spark, f"{root}/alerts", ALERT_DDL)

    def transform(self, messages: DataFrame) -> DataFrame:
        # Keep the raw payload only for rejected messages; it would otherwise dominate the cached batch.
        return parse_and_validate_messages(messages).withColumn(
            "value", when(col("reason").isNotNull(), col("value"))
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with cached(batch):
            scored_orders = with_verdict(get_valid_orders(batch), self.policy)
            run_concurrently(
                self.spark,
                [
                    lambda: self.rejects.append(
                        get_rejected_messages(batch), commit_id
                    ),
                    lambda: self.log.append(to_log_lines(scored_orders), commit_id),
                    lambda: self.alerts.append(to_alerts(scored_orders), commit_id),
                    lambda: self.store.insert(
                        ORDERS, scored_orders, "arrival_seq", commit_id
                    ),
                ],
            )

    def result(self) -> DataFrame:
        """Return the orders table. `arrival_seq` is null for orders stored before the stream started."""
        return self.store.table(ORDERS).read().select(*ORDERS.columns, "arrival_seq")

    def entries_per_message(self, messages: DataFrame) -> DataFrame:
        """Count the rows per message in each output. A lost message has all zeros; one written twice has a 2."""
        outputs = {
            "reject_rows": self.rejects,
            "log_rows": self.log,
            "alert_rows": self.alerts,
            "order_rows": self.store.table(ORDERS),
        }
        entries = messages.select("arrival_seq", lit("delivered").alias("output"))
        for name, table in outputs.items():
            entries = entries.unionByName(
                table.read().select("arrival_seq", lit(name).alias("output"))
            )
        return (
            entries.filter(col("arrival_seq").isNotNull())
            .groupBy("arrival_seq")
            .agg(*(count_if(col("output") == name).alias(name) for name in outputs))
        )


class AlertOutbox(StreamJob):
    """Standalone job that writes only the fraud alerts."""

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        super().__init__(spark, root, policy)
        self.alerts = AppendTable(spark, f"{root}/alerts", ALERT_DDL)

    def transform(self, messages: DataFrame) -> DataFrame:
        return to_alerts(score(messages, self.policy))

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.alerts.append(batch, commit_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class DecisionLog(StreamJob):
    """Standalone job that writes only the audit log."""

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        super().__init__(spark, root, policy)
        self.log = AppendTable(spark, f"{root}/log", LOG_DDL)

    def transform(self, messages: DataFrame) -> DataFrame:
        return to_log_lines(score(messages, self.policy))

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.log.append(batch, commit_id)

    def result(self) -> DataFrame:
        return self.log.read()
