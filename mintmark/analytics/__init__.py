"""Analytics beyond the marts: per-coin time series, market structure, portfolio attribution and fitted models."""
