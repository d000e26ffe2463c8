SELECT row_seq, country_code, source, source_name
FROM customer_addresses
JOIN clean_addresses USING (row_seq, country_code)
