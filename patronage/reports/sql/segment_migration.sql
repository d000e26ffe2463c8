WITH spent AS (
    SELECT country_code, customer_id, sum(net_amount) AS net
    FROM typed_transactions
    WHERE transaction_date BETWEEN DATE '2024-10-01' AND DATE '2025-09-30'
    GROUP BY ALL
)
SELECT
    country_code, earlier.customer_segment AS from_segment, rfm_today.customer_segment AS to_segment,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code, from_segment) AS share,
    coalesce(sum(net), 0)::DECIMAL(18, 2) AS net_between
FROM rfm_by_date AS earlier
JOIN rfm_today USING (country_code, customer_id)
LEFT JOIN spent USING (country_code, customer_id)
WHERE as_of = DATE '2024-09-30'
GROUP BY country_code, from_segment, to_segment
