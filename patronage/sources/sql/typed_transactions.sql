SELECT
    row_seq, country_code, invoice_number, order_number, customer_reference, transaction_date,
    gross_amount, tax1, tax2, tax3, customer_id, net_amount
FROM typed_rows
WHERE source_table = 'customer_transactions'
