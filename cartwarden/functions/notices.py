"""Alert payloads and audit log lines for scored orders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from cartwarden.functions.rules import is_fraud

# Templates for the alert title, the webhook body (the colour is red as an RGB integer) and the audit log
# lines. Downstream tools parse them, so wording and spacing must not change.
ALERT_TITLE = "FRAUD DETECTED: %s"
ALERT_BODY = '{"embeds":[{"title":%s,"color":15548997,"fields":[%s,%s,%s]}]}'
FRAUD_LINE = "   >>> [FRAUD]   Order: %s | User: %s | Reason: %s"
GENUINE_LINE = "[OK]   Order: %s | Status: Genuine"


def alert_title() -> Column:
    return format_string(ALERT_TITLE, "order_id")


def alert_payload() -> Column:
    """Build the alert's JSON payload for a chat webhook. The amount keeps its original formatting."""
    inline = lit(True).alias("inline")
    return format_string(
        ALERT_BODY,
        to_json(alert_title().cast("variant")),
        _alert_field("User", "user_id", inline),
        _alert_field("Amount", "amount_text", inline),
        _alert_field("Reason", "reasons"),
    )


def _alert_field(name: str, column: str, *layout_options: Column) -> Column:
    """Serialize one alert field to JSON. Fields are serialized separately because their keys differ and nulls are kept."""
    field = struct(lit(name).alias("name"), col(column).alias("value"), *layout_options)
    return to_json(field, {"ignoreNullFields": "false"})


def format_decision_line() -> Column:
    fraud_line = format_string(
        FRAUD_LINE, "order_id", coalesce("user_id", lit("None")), "reasons"
    )
    return when(is_fraud(), fraud_line).otherwise(
        format_string(GENUINE_LINE, "order_id")
    )
