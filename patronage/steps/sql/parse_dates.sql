SELECT
    row_seq, country_code, raw.registration_date, raw.birth_date,
    parsed.registration_date AS parsed_registration_date, parsed.birth_date AS parsed_birth_date
FROM customer_addresses AS raw
JOIN typed_addresses AS parsed USING (row_seq, country_code)
