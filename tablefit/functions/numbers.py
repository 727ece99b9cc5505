"""Missing-value handling and numeric parsing shared by all operators."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tablefit.functions.columns import quoted

# Possessive quantifiers prevent backtracking, so very long strings are matched in linear time.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
SPACES_PATTERN = r" *+"
WHITESPACE_PATTERN = r"\s*+"


def finite_or_null(value: Column) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def all_finite(names: Iterable[str]) -> Column:
    """Return whether all named columns are finite. Supports Parquet predicate pushdown."""
    predicates = (
        f"{name} > double('-inf') AND {name} < double('inf')"
        for name in map(quoted, names)
    )
    return expr(" AND ".join(predicates))


def is_full_match(text: Column, pattern: str, padding: str = SPACES_PATTERN) -> Column:
    """Return whether the entire string matches the pattern, ignoring surrounding padding."""
    return text.rlike(rf"\A{padding}(?:{pattern}){padding}\z")


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column, padding: str = SPACES_PATTERN) -> Column:
    """Parse an ASCII decimal string to the nearest double, returning null if it is invalid.

    A plain cast would also accept ``3d``, ``0x1p3`` and ``nan``. Out-of-range values overflow to
    infinity: apply `finite_or_null` in a later projection so each string is parsed only once.
    """
    return when(is_full_match(text, DECIMAL_PATTERN, padding), text.try_cast("double"))
