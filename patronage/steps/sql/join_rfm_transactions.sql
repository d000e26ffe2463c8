SELECT country_code, customer_id, order_number, transaction_date, net_amount, a.row_seq AS address_seq
FROM typed_addresses AS a
LEFT JOIN transactions_until_cutoff USING (country_code, customer_id)
