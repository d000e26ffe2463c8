WITH ranked AS (
    SELECT
        country_code, customer_id, monetary,
        row_number() OVER by_value AS value_rank,
        (sum(monetary) OVER by_value)::DECIMAL(18, 2) AS running_net,
        sum(monetary) OVER (PARTITION BY country_code) AS total
    FROM rfm_today
    WHERE monetary > 0
    WINDOW by_value AS (PARTITION BY country_code ORDER BY monetary DESC, customer_id)
)
SELECT
    * EXCLUDE (total),
    running_net::DOUBLE / total AS running_share,
    CASE WHEN running_net - monetary < total * 0.8 THEN 'A' WHEN running_net - monetary < total * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
