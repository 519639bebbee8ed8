"""Predicates, normalization and comparison helpers, mostly for strings."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def is_non_empty(column: str) -> Column:
    """Check that a column is neither null nor ''. Whitespace-only strings count as non-empty."""
    return null_as_false(col(column) != "")


def has_single_at_sign(email: Column) -> Column:
    """Check that an email address contains exactly one '@'."""
    return email.rlike(r"\A[^@]*@[^@]*\z")


def mailbox(email: Column) -> Column:
    """Normalize an email: trim spaces, lowercase A-Z and strip '+tags'. Return null unless it has exactly one '@'."""
    # lower() is much faster but also lowercases non-ASCII letters, so use it only for ASCII addresses.
    is_ascii = octet_length(email) == length(email)
    lowercased = when(is_ascii, lower(email)).otherwise(
        translate(email, ascii_uppercase, ascii_lowercase)
    )
    return when(
        has_single_at_sign(email), regexp_replace(trim(lowercased), r"\+[^@]*@", "@")
    )


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the `field_names` whose values differ between two structs, joined by ', '. The comparison is null-safe."""
    return concat_ws(
        ", ", *(when(~left[name].eqNullSafe(right[name]), name) for name in field_names)
    )


def to_sql_literal(value: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are also escaped to prevent Spark's variable substitution."""
    return "'{}'".format(
        value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
