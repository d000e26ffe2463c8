WITH snapshots AS (
    SELECT
        country_code, customer_id, as_of, customer_segment,
        row_number() OVER (PARTITION BY country_code, customer_id ORDER BY as_of)
            - row_number() OVER (PARTITION BY country_code, customer_id, customer_segment ORDER BY as_of) AS run
    FROM rfm_by_date
    WHERE month(as_of) IN (6, 12)
)
SELECT
    country_code, customer_id,
    min(as_of) AS valid_from,
    nullif(last_day(max(as_of) + 170), DATE '2025-12-31') AS valid_to,
    customer_segment,
    count(*)::INTEGER AS snapshots
FROM snapshots
GROUP BY country_code, customer_id, customer_segment, run
