SELECT row_seq, country_code, customer_id, customer_group
FROM typed_rows
WHERE source_table = 'customer_groups'
