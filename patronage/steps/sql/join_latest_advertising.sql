SELECT country_code, customer_id, row_seq AS address_seq, last_advertising_date, last_media_code
FROM typed_addresses
LEFT JOIN latest_advertising USING (country_code, customer_id)
