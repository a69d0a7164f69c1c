-- The current version of every exchange rate, kept from a stream of restatements.
SELECT * FROM {{stg_fx_rates}}
