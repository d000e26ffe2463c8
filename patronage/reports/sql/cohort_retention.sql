WITH starts AS (
    SELECT country_code, customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM customer_orders
    GROUP BY country_code, customer_id
)
SELECT
    country_code, cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(order_value)::DECIMAL(18, 2) AS net_sales
FROM (SELECT *, count(*) OVER (PARTITION BY country_code, cohort_month) AS cohort_size FROM starts)
JOIN customer_orders USING (country_code, customer_id)
WHERE order_date <= DATE '2025-09-30'
GROUP BY country_code, cohort_month, months_since, cohort_size
