WITH days_active AS (
    SELECT country_code, customer_id, transaction_date + idle AS as_of, idle
    FROM (
        SELECT *, unnest(range(366))::INTEGER AS idle
        FROM (SELECT DISTINCT country_code, customer_id, transaction_date FROM typed_transactions)
        JOIN customer_accounts USING (country_code, customer_id)
        WHERE transaction_date >= DATE '2022-06-01'
    )
)
SELECT
    country_code, as_of,
    count(DISTINCT customer_id) FILTER (idle <= 30) AS active_30,
    count(DISTINCT customer_id) FILTER (idle <= 90) AS active_90,
    count(DISTINCT customer_id) FILTER (idle <= 180) AS active_180,
    count(DISTINCT customer_id) AS active_365
FROM (
    SELECT country_code, unnest(generate_series(DATE '2023-07-01', DATE '2025-09-30', INTERVAL 1 DAY))::DATE AS as_of
    FROM (SELECT DISTINCT country_code FROM customer_accounts)
)
LEFT JOIN days_active USING (country_code, as_of)
GROUP BY ALL
