"""Explicit schemas for all input tables. Types are never inferred, so integer values cannot change a column's type."""

from collections.abc import Mapping

from mintmark.functions.money import STORAGE_DECIMAL

# Market snapshot fields, named as in the market API.
MARKET_FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "current_price": STORAGE_DECIMAL,
    "market_cap": STORAGE_DECIMAL,
    "market_cap_rank": "int",
    "fully_diluted_valuation": STORAGE_DECIMAL,
    "total_volume": STORAGE_DECIMAL,
    "high_24h": STORAGE_DECIMAL,
    "low_24h": STORAGE_DECIMAL,
    "price_change_24h": STORAGE_DECIMAL,
    "price_change_percentage_24h": STORAGE_DECIMAL,
    "market_cap_change_24h": STORAGE_DECIMAL,
    "market_cap_change_percentage_24h": STORAGE_DECIMAL,
    "circulating_supply": STORAGE_DECIMAL,
    "total_supply": STORAGE_DECIMAL,
    "max_supply": STORAGE_DECIMAL,
    "ath": STORAGE_DECIMAL,
    "ath_change_percentage": STORAGE_DECIMAL,
    "ath_date": "string",
    "atl": STORAGE_DECIMAL,
    "atl_change_percentage": STORAGE_DECIMAL,
    "atl_date": "string",
    "last_updated": "string",
    "price_change_percentage_24h_in_currency": STORAGE_DECIMAL,
    "price_change_percentage_7d_in_currency": STORAGE_DECIMAL,
    "price_change_percentage_30d_in_currency": STORAGE_DECIMAL,
}
MARKET_DECIMALS = tuple(
    name for name, dtype in MARKET_FIELDS.items() if dtype == STORAGE_DECIMAL
)

_LOAD_METADATA_COLUMNS = {"_ingested_at": "timestamp", "_load_id": "string"}
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "load_id": "string",
    "run_ts": "timestamp",
    "http_status": "int",
    "body": "string",
}

COLUMNS = {
    "coins_markets_raw": {**MARKET_FIELDS, **_LOAD_METADATA_COLUMNS},
    "coin_market_chart_raw": {
        "coin_id": "string",
        "price_ts_ms": "bigint",
        "price_date": "date",
        "price_usd": STORAGE_DECIMAL,
        "market_cap_usd": STORAGE_DECIMAL,
        "total_volume_usd": STORAGE_DECIMAL,
        **_LOAD_METADATA_COLUMNS,
    },
    "fx_rates_raw": {
        "rate_date": "string",
        "base": "string",
        "quote": "string",
        "rate": STORAGE_DECIMAL,
        **_LOAD_METADATA_COLUMNS,
    },
    "load_ledger": {
        "load_id": "string",
        "schema_name": "string",
        "status": "bigint",
        "inserted_at": "timestamp",
    },
    "portfolio_holdings": {
        "holding_id": "bigint",
        "coin_id": "string",
        "quantity": STORAGE_DECIMAL,
        "acquired_date": "date",
        "cost_basis_usd": STORAGE_DECIMAL,
    },
    "market_responses": _RESPONSE_COLUMNS,
    "chart_responses": {**_RESPONSE_COLUMNS, "coin_id": "string", "window_days": "int"},
    "fx_responses": _RESPONSE_COLUMNS,
    "holdings_csv_lines": {"line_no": "bigint", "line_text": "string"},
    "tracked_lists": {"list_id": "bigint", "kind": "string", "entries": "string"},
}

LANDED_TABLES = (
    "coins_markets_raw",
    "coin_market_chart_raw",
    "fx_rates_raw",
    "load_ledger",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
