-- The dated orders of customers.
SELECT
    country_code, customer_id, order_number AS order_id,
    min(transaction_date) AS order_date,
    coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS order_value
FROM typed_transactions
JOIN customer_accounts USING (country_code, customer_id)
WHERE order_number IS NOT NULL
GROUP BY ALL
HAVING order_date IS NOT NULL
