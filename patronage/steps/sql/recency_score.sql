SELECT country_code, customer_id, recency_days, r_score FROM rfm_today
