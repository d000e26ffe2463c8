SELECT
    row_seq, country_code, customer_id, salutation, title, first_name, last_name, source, postal_code, city,
    marketing_consent, phone, registration_date, birth_date
FROM typed_rows
WHERE source_table = 'customer_addresses'
