"""Lenient number parsing, and ratios that are exact to the requested decimal place."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_SHORT_INTEGER = r"\A\d{1,18}\z"
_WIDE_INTEGER = "decimal(20,0)"


def try_number(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero; null if invalid or too big.

    For example, `12.5` parses to 13, `1e3` to 1000 and `1,204` to null.
    """
    # Check the magnitude first: the decimal cast would expand `1e-999999999` to all its digits.
    magnitude = F.abs(F.when(text.rlike(_DECIMAL), text).try_cast("double"))
    return (
        F.when(text.rlike(_SHORT_INTEGER), text.try_cast("bigint"))
        .when(magnitude < 0.1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,0)").try_cast("bigint"))
    )


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1) -> Column:
    """Return `scale * numerator / denominator` as a double; null if `denominator` is 0."""
    return F.try_divide(numerator * float(scale), denominator)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half up, tolerating floating-point error so that 1.00499999999999989 rounds up."""
    return F.round(F.round(value, places + 9), places)


def percent_truncated(part: Column, total: Column, places: int = 2) -> Column:
    """Return the percentage of two integers, truncated toward zero; null if `total` is 0.

    Uses integer arithmetic, because with doubles 29 out of 100 would truncate to 28.99.
    """
    return _scaled_quotient(
        part.cast(_WIDE_INTEGER) * 10 ** (places + 2), total, places
    )


def percent_rounded(part: Column, total: Column, places: int = 2) -> Column:
    """Return the percentage of two counts with exact half-up rounding; null if `total` is 0."""
    doubled = part.cast(_WIDE_INTEGER) * (2 * 10 ** (places + 2))
    return _scaled_quotient(doubled + total, total.cast(_WIDE_INTEGER) * 2, places)


def _scaled_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the integer quotient divided by `10**places`."""
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return quotient.cast("double") / 10**places
