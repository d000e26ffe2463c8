SELECT row_seq, country_code, customer_id, advertising_date, media_code
FROM typed_rows
WHERE source_table = 'advertising_data'
