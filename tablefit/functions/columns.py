"""Helpers for referencing columns whose names may contain spaces, dots or backticks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the named top-level column, without treating dots as nested field access."""
    return col(quoted(name))


def as_double(name: str) -> Column:
    """Cast the named numeric column to double."""
    return expr(f"CAST({quoted(name)} AS DOUBLE)")


def to_columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def literal_at(values: Sequence, index: Column) -> Column:
    """Return the literal at a zero-based index, avoiding a join for small lookups."""
    return get(lit(list(values)), index)
