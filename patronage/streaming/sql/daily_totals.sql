-- What a day's close and its adjustments add up to, however the stream was batched.
SELECT
    country_code, transaction_date AS sales_date,
    count(*) AS total_rows,
    coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS total_net
FROM typed_transactions
WHERE transaction_date <= DATE '2025-09-30'
GROUP BY ALL
