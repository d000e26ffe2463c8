SELECT
    country_code, transaction_date AS sales_date, channel_type,
    count(*) AS row_count,
    coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS net_sales,
    sum(least(net_amount, 0))::DECIMAL(18, 2) AS refunds
FROM typed_transactions
LEFT JOIN customer_profiles USING (country_code, customer_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
