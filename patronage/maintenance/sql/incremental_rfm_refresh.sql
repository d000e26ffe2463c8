-- Full runs on each of the four dates.
SELECT
    country_code, customer_id, frequency, monetary, recency, r_score, f_score, m_score, customer_segment,
    CASE
        WHEN segments[3] <> customer_segment THEN DATE '2025-09-30'
        WHEN segments[2] <> customer_segment THEN DATE '2025-08-31'
        WHEN segments[1] <> customer_segment THEN DATE '2025-07-31'
        ELSE DATE '2025-06-30'
    END AS segment_since
FROM rfm_today
JOIN (
    SELECT country_code, customer_id, list(customer_segment ORDER BY as_of) AS segments
    FROM rfm_by_date
    WHERE as_of >= DATE '2025-06-30'
    GROUP BY ALL
) USING (country_code, customer_id)
