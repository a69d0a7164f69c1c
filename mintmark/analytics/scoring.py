"""Score a warehouse's current prices with its stored models, without retraining."""

from pyspark.sql import DataFrame

from mintmark.analytics import forecasts, segments
from mintmark.operators.versions import deduplicate_by_key
from mintmark.plans.relations import PRICE_FACT, Relations
from mintmark.storage.warehouse import Warehouse


def current_segments(warehouse: Warehouse) -> DataFrame:
    """Return each coin's latest risk profile and the segment assigned by ``models.risk_segments``."""
    profiles = segments.risk_profiles(Relations.of_warehouse(warehouse)[PRICE_FACT])
    return segments.assign_segments(
        profiles, warehouse.table("models", "risk_segments").read()
    )


def coming_volatility(warehouse: Warehouse) -> DataFrame:
    """Use ``models.volatility`` to predict volatility for the week after each coin's last full week of returns."""
    examples = forecasts.volatility_examples(
        Relations.of_warehouse(warehouse)[PRICE_FACT]
    )
    latest_features = deduplicate_by_key(
        examples.drop("actual_pct", "known_on"), ["coin_id"], ["price_date"]
    )
    predictions = forecasts.predict_volatility(
        latest_features, warehouse.table("models", "volatility").read()
    )
    return predictions.select("coin_id", "price_date", "predicted_pct")


SCORERS = {"risk_segments": current_segments, "volatility": coming_volatility}
