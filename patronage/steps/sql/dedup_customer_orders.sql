SELECT *
FROM typed_transactions
QUALIFY row_number() OVER (PARTITION BY country_code, customer_id, order_number ORDER BY row_seq) = 1
