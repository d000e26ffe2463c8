SELECT DISTINCT country_code, customer_id, advertising_date AS contact_date, media_code
FROM typed_advertising
JOIN customer_accounts USING (country_code, customer_id)
WHERE advertising_date IS NOT NULL AND media_code IS NOT NULL
