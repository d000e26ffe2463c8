SELECT
    c.country_code, date_trunc('month', contact_date)::DATE AS contact_month, media_code, customer_segment,
    count(*) AS contacts,
    count(DISTINCT c.customer_id) AS customers,
    count(*) FILTER (c.answered) AS answered,
    avg(c.answered::INTEGER) AS response_rate
FROM contact_outcomes AS c
ASOF JOIN (FROM rfm_by_date WHERE month(as_of) IN (6, 12)) AS s
    ON s.country_code = c.country_code AND s.customer_id = c.customer_id AND contact_date > as_of
WHERE contact_date BETWEEN DATE '2023-07-01' AND DATE '2025-08-31'
GROUP BY ALL
