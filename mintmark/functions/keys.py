"""Natural and surrogate keys. Surrogate keys are pure functions of the natural key, so facts need no lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, md5


def normalize_coin_id_sql(text: str) -> str:
    """Return SQL that trims and lowercases a coin ID."""
    return f"lower(trim({text}))"


def normalize_code_sql(text: str) -> str:
    """Return SQL that trims and uppercases a ticker or currency code."""
    return f"upper(trim({text}))"


def coin_slug(text: str) -> Column:
    """Return ``normalize_coin_id_sql`` as a column."""
    return expr(normalize_coin_id_sql(text))


def upper_code(text: str) -> Column:
    """Return ``normalize_code_sql`` as a column."""
    return expr(normalize_code_sql(text))


def surrogate_key(natural_key: str) -> Column:
    """Return the surrogate key of a coin or currency: the hex MD5 of its natural key."""
    return md5(natural_key)


def date_key(day: str) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    return expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")
