WITH days AS (
    SELECT
        country_code, transaction_date AS sales_date,
        count(row_seq) AS row_count, count(row_seq) - count(net_amount) AS null_net_rows
    FROM (
        SELECT
            country_code,
            unnest(generate_series(DATE '2020-05-01', DATE '2025-09-30', INTERVAL 1 DAY))::DATE AS transaction_date
        FROM (SELECT DISTINCT country_code FROM customer_transactions)
    )
    LEFT JOIN typed_transactions USING (country_code, transaction_date)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN row_count < usual_count / 2 THEN 'low' WHEN row_count > usual_count * 2 THEN 'high' ELSE 'normal' END
        AS flag
FROM (
    SELECT *, (median(row_count) OVER (
        PARTITION BY country_code, weekday(sales_date) ORDER BY sales_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ))::BIGINT AS usual_count
    FROM days
)
WHERE sales_date >= DATE '2020-07-01'
