"""Small general-purpose column expressions."""

import string
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    replace,
    size,
    struct,
    transform,
    translate,
    unix_date,
    when,
)

from linkloom.schema import TIME


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast(TIME)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up, using exact integer arithmetic."""
    return call_function("div", dividend, lit(divisor)) + (dividend % divisor > 0).cast(
        "long"
    )


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    return coalesce(
        *[when(condition, label) for label, condition in cases.items()], lit(otherwise)
    )


def explode_labels(cases: Mapping[str, Column]) -> Column:
    """Generate one row per case, containing its label if the condition is true and null otherwise."""
    return explode(
        array(*[when(condition, label) for label, condition in cases.items()])
    )


def explode_pairs(elements: Column, first_col: str, second_col: str) -> Column:
    """Generate one row per pair of array elements, earlier element first. Callers must keep the array small."""

    def build_pairs(element: Column, index: Column) -> Column:
        remaining = F.slice(elements, index + 2, size(elements))
        return transform(
            remaining,
            lambda other: struct(element.alias(first_col), other.alias(second_col)),
        )

    return inline(flatten(transform(elements, build_pairs)))


def descending_date_key(date_col: Column) -> Column:
    """Return a key that sorts dates in descending order, for use inside ``min(struct(...))``."""
    return -unix_date(date_col)


def floor_log2(count: Column) -> Column:
    """Return ``floor(log2(count))`` for a positive count: 0 for 1, 1 for 2 and 3, 2 for 4 to 7, and so on."""
    return length(F.bin(count)) - 1
