WITH counted AS (
    SELECT country_code, source_table AS stage FROM raw_rows
    UNION ALL SELECT country_code, 'transactions_until_cutoff'
        FROM typed_transactions WHERE transaction_date <= DATE '2025-09-30'
    UNION ALL SELECT country_code, 'customer_detail' FROM customer_detail
    UNION ALL SELECT country_code, 'customer_analysis' FROM customer_analysis
    UNION ALL SELECT country_code, 'rfm_segments' FROM rfm_segments
)
SELECT country_code, stage, count(counted.stage) AS row_count
FROM (
    SELECT country_code, unnest([
        'customer_addresses', 'customer_transactions', 'customer_emails', 'advertising_data', 'email_preferences',
        'customer_groups', 'transactions_until_cutoff', 'customer_detail', 'customer_analysis', 'rfm_segments'
    ]) AS stage
    FROM (SELECT DISTINCT country_code FROM raw_rows)
)
LEFT JOIN counted USING (country_code, stage)
GROUP BY ALL
