"""A warehouse of coin prices, exchange rates and portfolio valuations, built and served with Spark."""

__version__ = "0.1.0"
