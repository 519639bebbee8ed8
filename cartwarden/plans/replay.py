"""Replay quarantined messages to recover orders that were rejected only for known formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cartwarden.plans.messages import parse_and_validate_messages, with_verdict
from cartwarden.schemas import ORDERS
from cartwarden.sources.tables import AppendTable
from cartwarden.streaming.consumer import OrderConsumer, to_alerts

_REPAIRED_DDL = f"arrival_seq bigint, value string, {ORDERS.ddl}, reasons string, amount_text string"
_OUTCOME_DDL = f"arrival_seq bigint, value string, outcome string, {ORDERS.ddl}"


def replay_rejects(consumer: OrderConsumer) -> DataFrame:
    """Repair, score and store rejects not yet replayed, and return the outcomes of all replays so far.

    Each row holds the original payload and its `outcome`: 'unmendable' if the message is still invalid,
    'duplicate' if its order id is already stored or belongs to an earlier repaired message, and otherwise
    'recovered'. Recovered fraud orders emit alerts. An interrupted replay is completed by the next run.

    The orders table allows one writer at a time, so run this only after the consumer has caught up and stopped.
    This also ensures that a valid message takes precedence over a repaired one.
    """
    spark = consumer.spark
    repaired_table = AppendTable(
        spark, f"{consumer.root}/mended_rejects", _REPAIRED_DDL
    )
    outcomes_table = AppendTable(
        spark, f"{consumer.root}/replayed_rejects", _OUTCOME_DDL
    )
    with repaired_table.unseen(
        consumer.rejects.read().dropDuplicates(["arrival_seq"]), "arrival_seq"
    ) as pending_df:
        if not pending_df.isEmpty():
            scored_df = with_verdict(
                parse_and_validate_messages(pending_df, mend=True), consumer.policy
            )
            is_valid = col("reason").isNull()
            repaired_table.append(
                scored_df.withColumns(
                    {name: when(is_valid, col(name)) for name in ORDERS.columns}
                )
            )

    for commit in sorted(set(repaired_table.commits()) - set(outcomes_table.commits())):
        batch_df = repaired_table.read(commit)
        inserted_df = consumer.store.insert(ORDERS, batch_df, "arrival_seq", commit)
        outcomes_df = batch_df.join(
            inserted_df.select("arrival_seq", lit("recovered").alias("outcome")),
            "arrival_seq",
            "left",
        )
        consumer.alerts.append(
            to_alerts(outcomes_df.filter(col("outcome").isNotNull())), commit
        )
        # Write the outcomes last, because they mark the commit as complete.
        fallback_outcome = when(col("order_id").isNull(), "unmendable").otherwise(
            "duplicate"
        )
        outcomes_table.append(
            outcomes_df.withColumn("outcome", coalesce("outcome", fallback_outcome)),
            commit,
        )
    return outcomes_table.read()
