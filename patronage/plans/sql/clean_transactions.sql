SELECT
    row_seq, country_code, customer_id, invoice_number, order_number, transaction_date,
    gross_amount, tax1, tax2, tax3, net_amount
FROM typed_transactions
