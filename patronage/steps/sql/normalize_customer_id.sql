SELECT row_seq, country_code, raw.customer_id AS raw_id, cleaned.customer_id
FROM customer_addresses AS raw
JOIN typed_addresses AS cleaned USING (row_seq, country_code)
