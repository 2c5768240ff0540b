-- Per rate date and currency, the most recently published rate.
SELECT rate_date, currency, arg_max(usd_per_unit, published_at) AS usd_per_unit, max(published_at) AS published_at
FROM fx_rate GROUP BY rate_date, currency
