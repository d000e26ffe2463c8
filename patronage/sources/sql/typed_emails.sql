SELECT row_seq, country_code, customer_id, email_address, is_primary
FROM typed_rows
WHERE source_table = 'customer_emails'
