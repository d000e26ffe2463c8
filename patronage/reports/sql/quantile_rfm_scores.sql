SELECT
    country_code, customer_id,
    (1 + 5 * (rank() OVER (country ORDER BY recency) - 1) // count(*) OVER country)::INTEGER AS r_quintile,
    (1 + 5 * (rank() OVER (country ORDER BY frequency) - 1) // count(*) OVER country)::INTEGER AS f_quintile,
    (1 + 5 * (rank() OVER (country ORDER BY monetary) - 1) // count(*) OVER country)::INTEGER AS m_quintile
FROM rfm_today
WHERE recency IS NOT NULL
WINDOW country AS (PARTITION BY country_code)
