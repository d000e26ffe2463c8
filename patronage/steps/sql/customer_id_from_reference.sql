SELECT row_seq, country_code, customer_reference, customer_id FROM typed_transactions
