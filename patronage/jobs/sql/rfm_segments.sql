SELECT *
FROM customer_lifetime_metrics
JOIN (SELECT * EXCLUDE (frequency, monetary, recency) FROM rfm_today) USING (country_code, customer_id)
LEFT JOIN (
    SELECT country_code, customer_id, first(customer_group ORDER BY row_seq) AS customer_group
    FROM typed_groups
    GROUP BY ALL
) USING (country_code, customer_id)
