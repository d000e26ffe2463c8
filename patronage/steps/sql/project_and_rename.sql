SELECT
    country_code, customer_id, order_number AS order_id, transaction_date AS order_date, net_amount AS total_net_sales,
    last_media_code AS last_advertising_media
FROM join_transactions
LEFT JOIN latest_advertising USING (country_code, customer_id)
