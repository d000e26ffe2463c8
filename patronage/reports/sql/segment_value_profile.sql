SELECT
    country_code, customer_segment,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS customer_share,
    sum(frequency)::BIGINT AS order_count,
    sum(monetary)::DECIMAL(18, 2) AS net_sales,
    sum(monetary)::DOUBLE / nullif(sum(sum(monetary)) OVER (PARTITION BY country_code), 0) AS sales_share,
    median(monetary::DOUBLE) AS median_monetary,
    avg(DATE '2025-09-30' - recency) AS mean_recency_days
FROM rfm_today
GROUP BY country_code, customer_segment
