SELECT
    t.row_seq, country_code, invoice_number, order_number, customer_reference, transaction_date,
    gross_amount, tax1, tax2, tax3, customer_id, net_amount, a.row_seq AS address_seq
FROM typed_addresses AS a
LEFT JOIN typed_transactions AS t USING (country_code, customer_id)
