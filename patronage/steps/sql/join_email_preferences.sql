SELECT p.row_seq, country_code, customer_id, email_type, a.row_seq AS address_seq
FROM typed_addresses AS a
LEFT JOIN typed_preferences AS p USING (country_code, customer_id)
