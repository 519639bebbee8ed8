"""JSON serialization and parsing for order messages.

Nearly all messages use the *standard layout* that producers write: the eight keys in order, with simple values.
As a fast path, a single regex validates and parses these. All others fall back to Spark's JSON parser.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from cartwarden.functions.text import null_as_false
from cartwarden.schemas import ORDER_COLUMNS, ORDER_FIELDS

TEXT_FIELDS = [field for field in ORDER_FIELDS if field.sql_type == "string"]

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], _NO_LIMIT),
}

# A string schema cannot distinguish 7 from "7", or a null from a missing key. Before parsing, every string (keys
# included) is therefore prefixed with an underscore, and null becomes "null_". The parser also rejects very long keys,
# so well-formed ones are truncated to a length no order key has. An unterminated string consumes the remaining input.
_KEY_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING_OR_NULL_PATTERN = rf'(?s)"({_KEY_CHARACTER_PATTERN}{{32}}+){_KEY_CHARACTER_PATTERN}*+"(?=\s*+:)|"((?:[^"\\]++|\\.)*+)"|(null)(?!\s*+:)|".*+'
_MARKED, _MARKED_NULL = '"$3_$1$2"', "null_"
_MARKED_VALUES_SCHEMA = "array<struct<{}>>".format(
    ", ".join(f"_{name}: string" for name in ORDER_COLUMNS)
)

# Fast-path strings are non-empty, with no escapes or control characters. Fast-path integers fit in 64 bits.
_STRING_PATTERN = r'"([^"\\\x00-\x1f]++)"'
_INTEGER_PATTERN = r"(0|-?[1-9][0-9]{0,17}+)"
_STANDARD_LAYOUT_PATTERN = (
    rf'\A\{{"order_id": ?{_STRING_PATTERN}, ?"user_id": ?(?:{_STRING_PATTERN}|null), ?"product_id": ?(?:{_STRING_PATTERN}|null), ?'
    rf'"quantity": ?{_INTEGER_PATTERN}, ?"amount": ?(?:{_INTEGER_PATTERN}|{_STRING_PATTERN}), ?"voucher_code": ?(?:{_STRING_PATTERN}|null), ?'
    rf'"country": ?(?:{_STRING_PATTERN}|null), ?"created_date": ?{_STRING_PATTERN}\}}\z'
)
_STANDARD_LAYOUT_REPLACEMENT = "$1\t$2\t$3\t$4\t$5$6\t$7\t$8\t$9"


def serialize_order() -> Column:
    """Serialize the eight order fields to JSON, keeping nulls. The timestamp has second precision and no time zone."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    }
    return to_json(struct(*ORDER_COLUMNS), options)


def parse_standard_layout(message: Column) -> Column:
    """Parse the eight values into a string array, with '' for a JSON null. Return null for a non-standard layout."""
    return split(
        nullif(
            regexp_replace(
                message, _STANDARD_LAYOUT_PATTERN, _STANDARD_LAYOUT_REPLACEMENT
            ),
            message,
        ),
        "\t",
    )


def parse_any_layout(message: Column) -> Column:
    """Parse a message into a struct of its eight string values (`texts`) and its structural error, if any (`fault`).

    Spark's parser stops after the first JSON value, so it would accept trailing content. The input is therefore
    wrapped as `[message, sentinel]`. The sentinel holds the message's own hash, which the message can't contain,
    so finding it as the second element proves that there is no trailing content.
    """
    sentinel = xxhash64(message).cast("string")
    marked_json = regexp_replace(message, _STRING_OR_NULL_PATTERN, _MARKED)
    wrapped_json = concat(
        lit("["), marked_json, lit(',{"_order_id":'), sentinel, lit("}]")
    )

    def extract_and_validate(parsed: Column) -> Column:
        values = {name: get(parsed, 0)[f"_{name}"] for name in ORDER_COLUMNS}
        is_single_object = get(parsed, 0).isNotNull() & (
            get(parsed, 1)["_order_id"] == sentinel
        )
        string_values = struct(
            *(_strip_marker(value).alias(name) for name, value in values.items())
        )
        return struct(
            string_values.alias("texts"),
            _get_structure_error(is_single_object, values).alias("fault"),
        )

    # Transform a single-element array so that the JSON is parsed once and reused by every check.
    return transform(
        array(from_json(wrapped_json, _MARKED_VALUES_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_and_validate,
    )[0]


def _strip_marker(value: Column) -> Column:
    return when(value.startswith("_"), substr(value, lit(2))).when(
        value != _MARKED_NULL, value
    )


def _get_structure_error(is_single_object: Column, values: dict[str, Column]) -> Column:
    """Return the first syntax, missing-key or JSON type error in a message's marked values, or null if valid."""

    def is_integer(name: str) -> Column:
        return values[name].rlike(r"\A-?[0-9]+\z")

    def is_valid_text(name: str) -> Column:
        return (
            values[name].startswith("_")
            | (values[name] == _MARKED_NULL)
            | is_integer(name)
        )

    return (
        when(~null_as_false(is_single_object), "bad_json")
        .when(
            ~reduce(and_, (value.isNotNull() for value in values.values())),
            "missing_key",
        )
        .when(
            ~reduce(and_, (is_valid_text(field.name) for field in TEXT_FIELDS)),
            "bad_text",
        )
        .when(~is_integer("quantity"), "bad_quantity")
    )
