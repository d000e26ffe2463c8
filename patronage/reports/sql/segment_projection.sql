WITH RECURSIVE sizes AS (
    SELECT country_code, 0 AS years_ahead, customer_segment, customers::DOUBLE AS size FROM segment_distribution
    UNION ALL
    SELECT
        sizes.country_code, years_ahead + 1, coalesce(to_segment, customer_segment), sum(size * coalesce(share, 1))
    FROM sizes
    LEFT JOIN segment_migration AS moves ON moves.country_code = sizes.country_code AND from_segment = customer_segment
    WHERE years_ahead < 5
    GROUP BY ALL
)
SELECT country_code, years_ahead, customer_segment, coalesce(size, 0) AS expected_customers
FROM (SELECT country_code, unnest([1, 2, 3, 4, 5]) AS years_ahead, customer_segment FROM segment_distribution)
LEFT JOIN sizes USING (country_code, years_ahead, customer_segment)
