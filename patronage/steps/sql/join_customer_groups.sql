SELECT * FROM customer_accounts LEFT JOIN dedup_customers USING (country_code, customer_id)
