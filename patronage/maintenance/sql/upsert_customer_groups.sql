SELECT
    country_code, customer_id, previous_group,
    coalesce(computed.customer_group, previous_group) AS customer_group,
    CASE
        WHEN earlier.customer_id IS NULL THEN 'inserted'
        WHEN computed.customer_id IS NULL THEN 'kept'
        WHEN previous_group IS DISTINCT FROM computed.customer_group THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (
    SELECT country_code, customer_id, first(customer_group ORDER BY row_seq) AS previous_group
    FROM typed_groups
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
) AS earlier
FULL JOIN customer_groups_export AS computed USING (country_code, customer_id)
