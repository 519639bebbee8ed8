"""The fraud rules, as expressions over an order's columns.

String comparisons are exact, so 'id' does not match the home country. A null number or timestamp does not trigger
a rule, but a null country does: an order that is not known to be domestic counts as foreign.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, format_string, hour, lit, when

from cartwarden.functions.text import null_as_false, is_non_empty

FRAUD = "frauds"
GENUINE = "genuine"


def is_fraud() -> Column:
    """Check whether the order status is exactly `FRAUD`. Other spellings and null evaluate to false."""
    return col("status").eqNullSafe(FRAUD)


def is_genuine() -> Column:
    return col("status").eqNullSafe(GENUINE)


class Rule(NamedTuple):
    name: str
    fires: Column
    reason: Column


@dataclass(frozen=True)
class Policy:
    """Thresholds for the fraud rules. Subclass and extend `rules` to add custom rules."""

    # The shop's current settings: home country, night end hour, item quantity, and two amounts in rupiah.
    home_country: str = "ID"
    night_end: int = 4
    quantity_limit: int = 100
    amount_limit: int = 100_000_000
    voucher_limit: int = 5_000_000

    def is_foreign(self) -> Column:
        return ~col("country").eqNullSafe(self.home_country)

    def is_night(self) -> Column:
        return null_as_false(hour("created_date") < self.night_end)

    def is_bulk(self) -> Column:
        return null_as_false(col("quantity") > self.quantity_limit)

    def is_large(self) -> Column:
        return null_as_false(col("amount") > self.amount_limit)

    def is_small(self) -> Column:
        return null_as_false(col("amount") < self.voucher_limit)

    def rules(self) -> list[Rule]:
        """Return the rules in the order their reasons are reported. No rule evaluates to null."""
        is_night = self.is_night()
        return [
            Rule("foreign_location", self.is_foreign(), lit("Foreign Location")),
            Rule(
                "night_quantity",
                self.is_bulk() & is_night,
                format_string("High Qty (%d) at Night", "quantity"),
            ),
            Rule(
                "night_amount", self.is_large() & is_night, lit("High Amount at Night")
            ),
            Rule(
                "voucher_abuse",
                is_non_empty("voucher_code") & self.is_small(),
                lit("Voucher Abuse"),
            ),
        ]

    def any_rule(self) -> Column:
        return reduce(or_, (rule.fires for rule in self.rules()))

    def status(self) -> Column:
        return when(self.any_rule(), FRAUD).otherwise(GENUINE)

    def reasons(self) -> Column:
        """Return the reasons of all triggered rules joined by ', ', or an empty string for a genuine order."""
        return concat_ws(
            ", ", *(when(rule.fires, rule.reason) for rule in self.rules())
        )

    def prescreen(self) -> Column:
        """Return the producer's prescreening status, which ignores the order hour and the voucher."""
        return when(
            self.is_bulk() | self.is_large() | self.is_foreign(), "FLAGGED"
        ).otherwise("SENT")


DEFAULT_POLICY = Policy()
