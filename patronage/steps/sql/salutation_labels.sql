SELECT row_seq, country_code, raw.salutation, cleaned.salutation AS label
FROM customer_addresses AS raw
JOIN clean_addresses AS cleaned USING (row_seq, country_code)
