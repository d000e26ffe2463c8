SELECT
    a.row_seq AS advertising_seq, t.row_seq AS transaction_seq, country_code, customer_id, media_code,
    (transaction_date - advertising_date)::INTEGER AS days_after, net_amount
FROM typed_advertising AS a
JOIN typed_transactions AS t USING (country_code, customer_id)
WHERE net_amount > 0 AND days_after BETWEEN 1 AND 30
