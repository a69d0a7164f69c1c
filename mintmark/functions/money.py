"""Exact decimal arithmetic for prices, quantities and exchange rates.

Amounts are stored as decimal(38,18), and the product of two would exceed the maximum precision. Each factor is
therefore cast, rounding half away from zero, to a narrower type that makes the product exactly a decimal(38,14). Values
that overflow become null, so one out-of-range lot cannot fail a build. This relies on ``session.REQUIRED_SETTINGS``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_divide, try_multiply

# Factor types: amount x rate and quantity x unit price both have 24 integer digits and 14 decimal places.
AMOUNT = "decimal(24,6)"
RATE = "decimal(14,8)"
QUANTITY = "decimal(20,8)"
UNIT_PRICE = "decimal(18,6)"

STORAGE_DECIMAL = "decimal(38,18)"
PERCENT = "decimal(18,6)"

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def parse_decimal(text: str) -> Column:
    """Parse a numeric string, rounded to 18 decimal places; null on invalid input or overflow.

    Values that underflow a double short-circuit to 0, because rescaling ``1e-999999999`` would stall a task.
    """
    return expr(
        f"""CASE WHEN {text} RLIKE r'^{DECIMAL_PATTERN}\\z'
            THEN try_cast(if(try_cast({text} AS double) = 0, '0', {text}) AS {STORAGE_DECIMAL}) END"""
    )


def cast_factor(value: str, factor_type: str) -> Column:
    """Cast ``value`` to ``AMOUNT``, ``RATE``, ``QUANTITY`` or ``UNIT_PRICE`` before multiplication."""
    return expr(f"try_cast({value} AS {factor_type})")


def position_value(quantity: str, price: str) -> Column:
    """Return the value of ``quantity`` coins at ``price``."""
    return try_multiply(cast_factor(quantity, QUANTITY), cast_factor(price, UNIT_PRICE))


def to_local(amount_usd: str, rate: str = "rate_to_usd") -> Column:
    """Convert a USD amount at a rate given in local currency units per USD."""
    return try_multiply(cast_factor(amount_usd, AMOUNT), cast_factor(rate, RATE))


def to_rounded_double(amount: str) -> Column:
    """Round an amount to 6 decimal places and cast it to double, for computing percentage changes."""
    return expr(f"CAST(try_cast({amount} AS decimal(38,6)) AS double)")


def pct_change(new: str | Column, old: str | Column) -> Column:
    """Return the percentage change from ``old`` to ``new``; null on overflow or if ``old`` rounds to 0 at 6 places.

    Each argument is a SQL expression for an amount, or a ``Column`` already converted by ``to_rounded_double``.
    """
    ratio = try_divide(
        *(
            to_rounded_double(amount) if isinstance(amount, str) else amount
            for amount in (new, old)
        )
    )
    return ((ratio - 1) * 100).try_cast(PERCENT)


def round_for_display(value: str, places: int = 2) -> Column:
    """Round ``value`` half away from zero to a decimal with scale ``places``, for display."""
    return expr(f"try_cast({value} AS decimal(38,{places}))")


def in_millions(amount: str) -> Column:
    """Scale a stored amount to millions, rounded for display."""
    return round_for_display(f"try_multiply({amount}, 0.000001)")


def in_billions(amount: str) -> Column:
    """Scale a stored amount to billions, rounded for display."""
    return round_for_display(f"try_multiply({amount}, 0.000000001)")


def percent_of(part: str, whole: str, places: int = 2) -> Column:
    """Return 100 x ``part`` / ``whole``, rounded for display; null if ``whole`` is 0.

    Uses decimal division so that exact halves round up, falling back to double only on overflow.
    """
    fraction = f"try_cast(try_divide({part}, {whole}) AS decimal(38,{places + 2}))"
    fallback = f"try_divide(CAST({part} AS double), CAST({whole} AS double)) * 100"
    return coalesce(
        round_for_display(f"try_multiply({fraction}, 100)", places),
        round_for_display(fallback, places),
    )
