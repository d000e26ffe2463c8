SELECT DISTINCT country_code, customer_id FROM typed_addresses WHERE customer_id IS NOT NULL
