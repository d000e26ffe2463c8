SELECT * EXCLUDE (email_type, registration_date)
FROM customer_lifetime_metrics
JOIN customer_period_metrics USING (country_code, customer_id)
