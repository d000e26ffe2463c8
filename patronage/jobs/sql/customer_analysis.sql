SELECT
    country_code, customer_id, order_number AS order_id,
    salutation, first_name, last_name, age_group, city, registration_date, source_name, channel_type,
    min(transaction_date) FILTER (order_number IS NOT NULL) AS order_date,
    coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS total_net_sales,
    last_advertising_date, last_media_code AS last_advertising_media, country
FROM customer_profiles
LEFT JOIN typed_transactions USING (country_code, customer_id)
LEFT JOIN latest_advertising USING (country_code, customer_id)
GROUP BY ALL
