SELECT
    country_code, customer_segment,
    (row_number() OVER (PARTITION BY country_code, customer_segment ORDER BY monetary DESC, customer_id))::INTEGER
        AS value_rank,
    customer_id, last_name, city, frequency, monetary, recency
FROM rfm_today
JOIN customer_profiles USING (country_code, customer_id)
QUALIFY value_rank <= 20
