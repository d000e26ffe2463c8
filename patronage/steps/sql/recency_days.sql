SELECT country_code, customer_id, recency, recency_days FROM rfm_today
