SELECT country_code, customer_id, customer_group
FROM typed_groups
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, customer_id ORDER BY row_seq) = 1
