SELECT
    country_code, customer_id, order_id,
    row_number() OVER (PARTITION BY country_code ORDER BY order_id IS NULL, customer_id, order_id) - 1
        AS records_before
FROM customer_analysis
