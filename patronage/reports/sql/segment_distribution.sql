SELECT
    country_code, customer_segment,
    count(*) AS customers,
    (sum(count(*)) OVER (PARTITION BY country_code))::BIGINT AS total_customers,
    (row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, customer_segment))::INTEGER AS size_rank
FROM rfm_today
GROUP BY country_code, customer_segment
