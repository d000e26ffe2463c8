WITH outcomes AS (
    SELECT
        country_code,
        ['customer_addresses', 'customer_transactions', 'email_preferences', 'customer_groups'] AS needed,
        if(list_has_all(sources, needed), 'ok', 'failed') AS status
    FROM delivered_sources
    WHERE is_configured OR list_has_any(sources, needed)
)
SELECT outcomes.country_code, status, customer_segment, customers, total_customers, size_rank
FROM outcomes
LEFT JOIN segment_distribution AS sizes ON sizes.country_code = outcomes.country_code AND status = 'ok'
WHERE status = 'failed' OR customers > 0
