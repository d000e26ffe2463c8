SELECT
    country_code, customer_id, order_number AS order_id,
    min(transaction_date) AS order_date,
    max(transaction_date) AS last_date,
    count(*) AS line_count,
    coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS total_net_sales
FROM typed_transactions
WHERE customer_id IS NOT NULL AND order_number IS NOT NULL
GROUP BY ALL
