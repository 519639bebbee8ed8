"""Test message validation against Python's JSON parser. The malformed messages are synthetic."""

import json
import random
import re
from datetime import datetime

from cartwarden.plans.messages import decode, parse_and_validate_messages, score
from cartwarden.plans.producer import to_replay_messages
from cartwarden.schemas import MESSAGE_DDL, ORDER_COLUMNS
from cartwarden.sources.shop import ShopData
from cartwarden.streaming.consumer import to_alerts
from tests.support import fetch_rows, make_df, message, tuples

STRING_FIELDS = ("order_id", "user_id", "product_id", "voucher_code", "country")
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
)
VALID_MESSAGE = message(1, "42")["value"]


def refuse(constant: str):
    raise ValueError(constant)


def parse_message_reference(payload: str | None) -> str | tuple:
    """Return the parsed order fields, or the rejection reason if the message is invalid."""
    try:
        fields = json.loads(payload, parse_constant=refuse)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"
    if not fields.keys() >= set(ORDER_COLUMNS):
        return "missing_key"
    for key in (*STRING_FIELDS, "amount"):
        fields[key] = str(fields[key]) if type(fields[key]) is int else fields[key]
    text_values = [fields[key] for key in STRING_FIELDS if fields[key] is not None]
    if fields["order_id"] is None or not all(
        isinstance(value, str) and len(value) <= 50 for value in text_values
    ):
        return "bad_text"
    if (
        type(fields["quantity"]) is not int
        or not -(2**63) <= fields["quantity"] < 2**63
    ):
        return "bad_quantity"
    digits = (
        fields["amount"].replace("Rp.", "").replace(",", "")
        if isinstance(fields["amount"], str)
        else ""
    )
    if (
        not re.fullmatch(" *[+-]?[0-9]+ *", digits)
        or not -(2**63) <= int(digits) < 2**63
    ):
        return "bad_amount"
    try:
        created_at = datetime.fromisoformat(
            re.fullmatch(TIMESTAMP_PATTERN, fields["created_date"], re.ASCII)[0]
        )
    except (TypeError, ValueError):
        return "bad_time"
    fields |= {"amount": int(digits), "created_date": created_at.replace(tzinfo=None)}
    return tuple(fields[key] for key in ORDER_COLUMNS)


def assert_matches_reference_parser(spark, payloads: list[str | None]) -> None:
    parsed_df = parse_and_validate_messages(
        make_df(spark, [{"value": payload} for payload in payloads], MESSAGE_DDL)
    )
    results = parsed_df.select("value", "reason", *ORDER_COLUMNS).collect()
    assert len(results) == len(payloads)
    outcomes = (
        (payload, reason or tuple(fields), parse_message_reference(payload))
        for payload, reason, *fields in results
    )
    assert [outcome for outcome in outcomes if outcome[1] != outcome[2]] == []


def test_message_must_be_single_strict_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        "[]",
        f"[{VALID_MESSAGE}]",
        VALID_MESSAGE.replace('"', "'"),
        f"\n {VALID_MESSAGE}\r\n\t",
    ]
    payloads += [
        VALID_MESSAGE + suffix
        for suffix in (
            "x",
            "}",
            "]",
            "]}",
            ",",
            VALID_MESSAGE,
            f",{VALID_MESSAGE}",
            ',{"order_id":1}]',
            "/**/",
            "\0",
        )
    ]
    payloads += [
        prefix + VALID_MESSAGE for prefix in ("\ufeff", "//\n", "null,", "\x0b")
    ]
    members = [
        "",
        '"x":NaN',
        '"x":01',
        '"x":"\\q"',
        '"x":"\t"',
        "x:1",
        '"x":{"amount":1,"amount":2}',
        '"":[[[1e999]]]',
    ]
    members += [
        '"amount":7',
        '"quantity":"7"',
        '"order_id":null',
        '"\\u0061mount":8',
        '"Amount":[]',
    ]
    members += ['"x":' + "9" * 3000]
    assert_matches_reference_parser(
        spark, payloads + [f"{VALID_MESSAGE[:-1]},{member}}}" for member in members]
    )


def test_extra_fields_have_no_depth_or_length_limit(spark):
    nested_array = "[" * 100_000 + "]" * 100_000
    long_string = 'k\\"' * 60_000
    expected_reasons = {
        f'"x":{nested_array}': None,
        f'"{long_string}":{{"{long_string}" :1}}': None,
        f'"amount":{nested_array},"amount":1': None,
        f'"x":{nested_array[1:]}': "bad_json",
        f'"{long_string}\\q":1': "bad_json",
        f'"x":"{long_string}': "bad_json",
        "null:1": "bad_json",
    }
    rows = [
        {"arrival_seq": n, "value": f"{VALID_MESSAGE[:-1]},{member}}}"}
        for n, member in enumerate(expected_reasons)
    ]
    parsed_df = parse_and_validate_messages(make_df(spark, rows, MESSAGE_DDL))
    assert tuples(parsed_df, "arrival_seq", "reason") == list(
        enumerate(expected_reasons.values())
    )
    nested_quantity_row = {
        "value": VALID_MESSAGE.replace('"quantity": 1', f'"quantity": {nested_array}')
    }
    assert decode(make_df(spark, [nested_quantity_row], MESSAGE_DDL)).isEmpty()


def test_matches_reference_parser_for_every_field_and_value_type(spark):
    values = [
        "null",
        "true",
        "0",
        "-0",
        "7",
        "-7",
        "7.0",
        "7e0",
        "1E2",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    values += [
        "9" * 30,
        "9" * 30 + ".0",
        "9" * 50,
        "9" * 51,
        "[]",
        "[7]",
        "{}",
        '{"a":1,"a":2}',
        '""',
        '"7"',
        '" 7 "',
    ]
    values += [
        '"true"',
        '"null"',
        '"Rp. 1,5"',
        '"2025-03-01"',
        '"a\\"\\\\\\n\\u00e9"',
        json.dumps("\U0001f600" * 50),
    ]
    values += ['"' + "é" * length + '"' for length in (50, 51, 20_000)]
    valid_fields = json.loads(VALID_MESSAGE)
    payloads = [
        json.dumps(valid_fields | {key: "@"}, **dump_options).replace('"@"', value)
        for key in ORDER_COLUMNS
        for value in values
        for dump_options in (
            {},
            {"separators": (",", ":")},
            {"indent": 1, "sort_keys": True},
        )
    ]
    payloads += [
        json.dumps(
            {key: value for key, value in valid_fields.items() if key != missing_key}
        )
        for missing_key in valid_fields
    ]
    assert_matches_reference_parser(spark, payloads)


def test_matches_reference_parser_for_fuzzed_messages(spark):
    rng = random.Random(2)

    def mutate(text: str) -> str:
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[],:\"'\\ \n\t0159.-+eEZé\0"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    edge_case = message(
        1,
        "7",
        amount="Rp.1,500",
        created_date="2025-03-01 02:00:00.5+07:00",
        x=[{"y": 1}],
    )
    seed_payloads = [VALID_MESSAGE, edge_case["value"]]
    assert_matches_reference_parser(
        spark, [mutate(rng.choice(seed_payloads)) for _ in range(30_000)]
    )


def test_stored_orders_round_trip_through_replay_and_decode(spark, awkward_shop):
    expected = fetch_rows(
        awkward_shop,
        """SELECT * EXCLUDE status REPLACE (date_trunc('second', created_date) AS created_date) FROM stored_orders
           WHERE quantity IS NOT NULL AND amount IS NOT NULL AND created_date IS NOT NULL
               AND (greatest(length(user_id), length(product_id)) > 50) IS NOT TRUE
           ORDER BY order_id""",
    )
    assert (
        tuples(
            decode(to_replay_messages(ShopData(spark, awkward_shop).orders())),
            *ORDER_COLUMNS,
        )
        == expected
    )


def test_alert_payload_format(spark):
    messages = make_df(
        spark,
        [message(1, 'a"9%s', user_id=None, amount="Rp.1,500", voucher_code="V1")],
        MESSAGE_DDL,
    )
    assert json.loads(to_alerts(score(messages)).first().payload) == {
        "embeds": [
            {
                "title": 'FRAUD DETECTED: a"9%s',
                "color": 15548997,
                "fields": [
                    {"name": "User", "value": None, "inline": True},
                    {"name": "Amount", "value": "Rp.1,500", "inline": True},
                    {"name": "Reason", "value": "Voucher Abuse"},
                ],
            }
        ]
    }
