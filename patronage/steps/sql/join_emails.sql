SELECT e.row_seq, country_code, customer_id, email_address, is_primary, a.row_seq AS address_seq
FROM typed_addresses AS a
LEFT JOIN typed_emails AS e USING (country_code, customer_id)
