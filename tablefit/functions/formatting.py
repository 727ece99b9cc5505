"""Format numbers for reports, matching Python's ``format`` exactly without a UDF."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_number,
    lit,
    lpad,
    reflect,
    regexp_replace,
    rint,
    signum,
    when,
)

from tablefit.functions.numbers import finite_or_null

MAX_PLACES = 9
BIGINT_LIMIT = 2.0**63


def format_fixed(value: Column, places: int, grouped: bool = False) -> Column:
    """Format a value with exactly `places` decimal places, or return null if it is not finite.

    The double's exact binary value is rounded half to even, so 2.675 gives ``2.67``. Spark's
    built-in formatters start from the shortest decimal representation and are inaccurate for some
    ties and for very large numbers. A negative value keeps its sign even if it rounds to zero.
    """
    if not 1 <= places <= MAX_PLACES:
        raise ValueError(f"places must lie between 1 and {MAX_PLACES}, got {places}")
    scale = 10**places
    number = finite_or_null(value)
    magnitude = F.abs(number)
    scaled_fraction = _round_scaled_fraction(magnitude - floor(magnitude), scale)
    integer_part = floor(magnitude) + floor(scaled_fraction / scale)
    fixed_point_text = concat(
        format_number(integer_part, 0) if grouped else integer_part.cast("string"),
        lit("."),
        lpad((scaled_fraction % scale).cast("string"), places, "0"),
    )
    digits = when(magnitude < BIGINT_LIMIT, fixed_point_text).when(
        magnitude.isNotNull(),
        concat(_format_large_integer(magnitude, grouped), lit("." + "0" * places)),
    )
    # Negative zero compares equal to zero, so read the sign from its string representation.
    is_negative = when(number == 0, number.cast("string").startswith("-")).otherwise(
        number < 0
    )
    return concat(when(is_negative, "-").otherwise(""), digits)


def format_dollars(value: Column) -> Column:
    """Format an amount to two decimal places with the sign after the ``$``, e.g. ``$-1,234.57``."""
    return concat(lit("$"), format_fixed(value, 2, grouped=True))


def _round_scaled_fraction(fraction: Column, scale: int) -> Column:
    """Round the exact product of a fraction and a power of ten to the nearest integer.

    The fraction is split into high and low parts whose products are exact (Dekker, 1971). This
    gives the correct rounding direction even when the floating-point product is a tie.
    """
    high_part = fraction.cast("float").cast("double")
    midpoint = floor(fraction * scale) + 0.5
    offset = (high_part * scale - midpoint) + (fraction - high_part) * scale
    return rint(midpoint + signum(offset) / 4).cast("bigint")


def _format_large_integer(magnitude: Column, grouped: bool) -> Column:
    """Format an integer too large for any SQL integer type, preserving every digit."""
    digits = reflect(lit("scala.math.BigDecimal"), lit("exact"), magnitude)
    return regexp_replace(digits, r"\B(?=(?:[0-9]{3})+\z)", ",") if grouped else digits
