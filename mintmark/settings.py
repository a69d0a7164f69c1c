"""Business settings shared across the warehouse."""

from datetime import date

BASE_CURRENCY = "USD"

# The currencies that the warehouse is expected to report in.
REPORTING_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "IDR", "SGD", "AUD", "CHF", "CAD")

# Default as-of date for the built-in queries. No model reads the system clock, so any date can be rebuilt.
DEFAULT_AS_OF = date(2024, 3, 1)
