SELECT country_code, customer_id, email_type, registration_date, frequency, monetary, recency
FROM rfm_today
JOIN customer_profiles USING (country_code, customer_id)
LEFT JOIN (
    SELECT country_code, customer_id, arg_min(email_type, row_seq) AS email_type FROM typed_preferences GROUP BY ALL
) USING (country_code, customer_id)
