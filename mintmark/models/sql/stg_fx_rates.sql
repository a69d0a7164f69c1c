-- The newest valid version of each published rate, with identity rates for the base currencies.
WITH versions AS (
    SELECT {{real_day(rate_date)}} AS rate_date, upper(trim(base, ' ')) AS base_currency,
           upper(trim(quote, ' ')) AS quote_currency, rate AS rate_to_usd, _ingested_at AS ingested_at
    FROM {{br_fx_rates}}
), winners AS (
    SELECT DISTINCT ON (rate_date, base_currency, quote_currency) *
    FROM versions
    WHERE rate_to_usd > 0 AND rate_date IS NOT NULL AND base_currency != quote_currency
    ORDER BY ingested_at DESC, rate_to_usd DESC
)
SELECT * FROM winners
UNION ALL
SELECT rate_date, base_currency, base_currency, 1, max(ingested_at) FROM winners GROUP BY rate_date, base_currency
