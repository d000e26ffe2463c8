WITH per_account AS (
    SELECT source_table, country_code, customer_id, count(*) AS size, count(known.customer_id) > 0 AS is_customer
    FROM typed_rows
    LEFT JOIN customer_accounts AS known USING (country_code, customer_id)
    GROUP BY ALL
)
SELECT
    source_table, country_code,
    sum(if(customer_id IS NULL, size, 0))::BIGINT AS null_id_rows,
    count(customer_id) AS accounts,
    count(customer_id) FILTER (size > 1) AS multi_row_accounts,
    max(if(customer_id IS NULL, 0, size)) AS max_rows,
    count(customer_id) FILTER (NOT is_customer) AS orphan_accounts,
    sum(if(customer_id IS NULL OR is_customer, 0, size))::BIGINT AS orphan_rows,
    (SELECT count(*) FROM customer_accounts AS c WHERE c.country_code = per_account.country_code)
        - count(*) FILTER (is_customer) AS absent_customers
FROM per_account
GROUP BY source_table, country_code
