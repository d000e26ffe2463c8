SELECT
    country_code,
    count(*) AS total_rows,
    count(DISTINCT customer_id) AS total_customers,
    sum(total_net_sales)::DECIMAL(18, 2) AS total_sales
FROM customer_analysis
GROUP BY ALL
