"""Test column expressions against hand-computed expected values."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit, struct

from cartwarden.functions.numbers import (
    parse_integer,
    parse_rupiah,
    percentage,
    truncate_decimal,
)
from cartwarden.functions.rules import DEFAULT_POLICY, Policy, Rule
from cartwarden.functions.text import mailbox
from cartwarden.functions.times import (
    ntz_to_utc_timestamp,
    parse_timestamp,
    parse_timestamp_ntz,
    to_utc_ntz,
)
from cartwarden.schemas import ORDERS
from tests.support import make_df, order, settings


def apply_column_function(spark, function, texts) -> dict:
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    return dict(df.select("text", function(col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def any_sql_mode(spark, request):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield


def test_parse_integer(spark):
    cases = {"12": 12, " -007 ": -7, "+2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        [None, "", "2147483648", "12.0", "1e3", "1_000", "\t1", "1\n", "- 1", "١٢"]
    )
    assert (
        apply_column_function(spark, lambda text: parse_integer(text, "int"), cases)
        == cases
    )


def test_parse_rupiah(spark):
    cases = {
        "1500": 1500,
        "Rp.1,500": 1500,
        "Rp. 1,500": 1500,
        "Rp.-5": -5,
        "1Rp.5,,": 15,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [None, "Rp.", "Rp.1.500", "Rp 5", "rp.5", "R,p.5", "12.7", "1e3", str(2**63)]
    )
    assert apply_column_function(spark, parse_rupiah, cases) == cases


def test_truncate_decimal_is_exact(spark):
    cases = {
        "12.7": 12,
        "-12.7": -12,
        " 2.5e4 ": 25_000,
        "1E+3": 1000,
        "12.": 12,
        "-.5": 0,
        "0.0012e4": 12,
        "15e-1": 1,
    }
    cases |= {"0." + "9" * 40: 0, "0e99": 0, "1e-99999999999": 0}
    cases |= {f"{2**63 - 1}.9": 2**63 - 1, f"{-(2**63)}.9": -(2**63)}
    cases |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "e5",
            "1e",
            "NaN",
            "Infinity",
            "0x10",
            "1,5",
            "1d",
            "1e19",
            "1e99999999999",
        ]
    )
    assert apply_column_function(spark, truncate_decimal, cases) == cases


def test_parse_timestamp_with_and_without_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    cases = {
        "2025-01-01": (datetime(2025, 1, 1), datetime(2025, 1, 1)),
        "2025-03-09 02:30:00": (dst_gap_time, dst_gap_time),
        "2025-01-01T02:00:00+07:00": (
            datetime(2025, 1, 1, 2),
            datetime(2024, 12, 31, 19),
        ),
        "2025-01-01T02:00:00-00:30": (
            datetime(2025, 1, 1, 2),
            datetime(2025, 1, 1, 2, 30),
        ),
        "2024-02-29T23:59:59.5Z": (datetime(2024, 2, 29, 23, 59, 59, 500_000),) * 2,
        "1500-01-01 00:00:00.000001": (datetime(1500, 1, 1, microsecond=1),) * 2,
        "9999-12-31T23:59:59.999999": (datetime.max, datetime.max),
    }
    invalid_dates = [
        None,
        "",
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        "2025-01-01Z",
        " 2025-01-01",
        "2025-01-01\n",
    ]
    invalid_times = [
        "02:00",
        "24:00:00",
        "23:59:60",
        "02:00:00.",
        "02:00:00.1234567",
        "02:00:00+07",
        "02:00:00+07:60",
    ]
    cases |= dict.fromkeys(
        invalid_dates + [f"2025-01-01T{time_str}" for time_str in invalid_times],
        (None, None),
    )

    def parse_ntz_and_utc(text):
        return struct(
            to_utc_ntz(ntz_to_utc_timestamp(parse_timestamp_ntz(text))),
            to_utc_ntz(parse_timestamp(text)),
        )

    assert apply_column_function(spark, parse_ntz_and_utc, cases) == cases


def test_mailbox_normalizes_email_addresses(spark):
    # These email addresses are synthetic.
    cases = {
        " Ani+a+b@X.test ": "ani@x.test",
        "É@A+b.test": "É@a+b.test",
        "+@": "@",
        "\ta@x.test": "\ta@x.test",
    }
    cases |= dict.fromkeys([None, "", "ani", "a@b@c"])
    assert apply_column_function(spark, mailbox, cases) == cases


def test_percentage_rounds_half_away_from_zero(spark):
    pairs = [(part, whole) for part in range(-4000, 4001, 3) for whole in (4000, -4000)]
    pairs += [
        (2**63 - 1, 2**63 - 1),
        (45 * 10**13 - 1, 9 * 10**18),
        (45 * 10**13, 9 * 10**18),
        (-1, 10**9),
    ]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            float((Decimal(100 * part) / whole).quantize(Decimal("0.01")))
            for part, whole in pairs
        ]
    df = spark.createDataFrame(
        [*pairs, (1, 0), (None, 1), (1, None)], "part bigint, whole bigint"
    )
    assert [row[0] for row in df.select(percentage("part", "whole")).collect()] == [
        *expected,
        None,
        None,
        None,
    ]


RULE_CASES = [
    ("ID", 1, 100_000, None, "12:00:00", "", "SENT"),
    (None, 1, 100_000, None, "12:00:00", "Foreign Location", "FLAGGED"),
    ("id", 1, 100_000, None, "12:00:00", "Foreign Location", "FLAGGED"),
    ("ID", 100, 100_000_000, None, "02:00:00", "", "SENT"),
    ("ID", 101, 9_000_000, None, "00:00:00", "High Qty (101) at Night", "FLAGGED"),
    ("ID", 100, 100_000_001, None, "03:59:59", "High Amount at Night", "FLAGGED"),
    ("ID", 150, 300_000_000, None, "04:00:00", "", "FLAGGED"),
    ("ID", 150, 300_000_000, None, None, "", "FLAGGED"),
    ("ID", 3, 4_999_999, "V1", "12:00:00", "Voucher Abuse", "SENT"),
    ("ID", 3, 5_000_000, "V1", "12:00:00", "", "SENT"),
    ("ID", None, None, "V1", "01:00:00", "", "SENT"),
    ("ID", 1, 100_000, "", "12:00:00", "", "SENT"),
    ("ID", 1, 100_000, " ", "12:00:00", "Voucher Abuse", "SENT"),
    (
        "MY",
        101,
        4_545_000,
        "V1",
        "01:00:00",
        "Foreign Location, High Qty (101) at Night, Voucher Abuse",
        "FLAGGED",
    ),
]


def test_fraud_rules_at_boundary_values(spark):
    rows = [
        order(
            "1", country=country, quantity=quantity, amount=amount, voucher_code=voucher
        )
        | {
            "created_date": time_str
            and datetime.fromisoformat(f"2025-03-09T{time_str}")
        }
        for country, quantity, amount, voucher, time_str, _, _ in RULE_CASES
    ]
    policy = DEFAULT_POLICY
    result_df = make_df(spark, rows, ORDERS.ddl).select(
        policy.reasons(), policy.prescreen(), policy.status()
    )
    expected = [
        (reasons, flag, "frauds" if reasons else "genuine")
        for *_, reasons, flag in RULE_CASES
    ]
    assert result_df.collect() == expected


def test_custom_policy_can_override_thresholds_and_add_rules(spark):
    class StricterPolicy(Policy):
        def rules(self):
            return [
                *super().rules(),
                Rule("anonymous", col("user_id").isNull(), lit("No Account")),
            ]

    orders = make_df(
        spark, [order("1", user_id=None, quantity=3, country="SG")], ORDERS.ddl
    )
    policy = StricterPolicy(home_country="SG", night_end=13, quantity_limit=2)
    assert (
        orders.select(policy.reasons()).first()[0]
        == "High Qty (3) at Night, No Account"
    )
