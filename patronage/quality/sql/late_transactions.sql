SELECT
    row_seq, country_code, transaction_date, latest_date_before,
    (latest_date_before - transaction_date)::INTEGER AS days_late,
    year(transaction_date) <> year(latest_date_before)
        OR (month(transaction_date) > 6) <> (month(latest_date_before) > 6) AS earlier_half_year,
    net_amount
FROM (
    SELECT *, max(transaction_date) OVER (PARTITION BY country_code ORDER BY row_seq) AS latest_date_before
    FROM typed_transactions
    WHERE transaction_date <= DATE '2025-09-30'
)
WHERE transaction_date < latest_date_before
