SELECT row_seq, country_code, customer_id, email_type
FROM typed_rows
WHERE source_table = 'email_preferences'
