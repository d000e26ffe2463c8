-- The customer-only run's result, but for the output paths.
WITH outcomes AS (
    SELECT
        country_code,
        ['customer_addresses', 'customer_transactions', 'customer_emails', 'advertising_data'] AS needed,
        if(list_has_all(sources, needed), 'ok', 'failed') AS status
    FROM delivered_sources
    WHERE is_configured OR list_has_any(sources, needed)
)
SELECT outcomes.country_code, status, if(status = 'ok', coalesce(COLUMNS('^total_'), 0), NULL)
FROM outcomes
LEFT JOIN sales_summary AS sales ON sales.country_code = outcomes.country_code AND status = 'ok'
