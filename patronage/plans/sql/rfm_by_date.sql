-- Every customer's metrics, scores and segment on the dates that the reports need: ten half-year ends,
-- 2024-09-30 and the last three month ends.
WITH dates AS (
    SELECT
        next_day::DATE - 1 AS as_of,
        make_date(year(as_of) - 5, if(month(as_of) > 6, 7, 1), 1) AS older_start,
        make_date(year(as_of) - 2, if(month(as_of) > 6, 7, 1), 1) AS recent_start
    FROM generate_series(DATE '2021-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS months(next_day)
    WHERE month(as_of) IN (6, 12) OR as_of = DATE '2024-09-30' OR as_of > DATE '2025-06-30'
), lines AS (
    SELECT
        c.country_code, c.customer_id, as_of, order_number, transaction_date, net_amount,
        transaction_date >= older_start AND transaction_date < recent_start AS older,
        transaction_date >= recent_start AND transaction_date < as_of AS recent
    FROM (SELECT *, unnest((SELECT list(dates) FROM dates), recursive := true) FROM customer_accounts) AS c
    LEFT JOIN typed_transactions AS t
        ON t.country_code = c.country_code AND t.customer_id = c.customer_id AND transaction_date <= as_of
), metrics AS (
    SELECT
        country_code, customer_id, as_of,
        count(DISTINCT order_number) AS frequency,
        coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS monetary,
        max(transaction_date) AS recency,
        count(DISTINCT order_number) FILTER (older) AS freq_3to5_years,
        coalesce(sum(net_amount) FILTER (older), 0)::DECIMAL(18, 2) AS monetary_3to5_years,
        count(DISTINCT order_number) FILTER (recent) AS freq_last_2_years,
        coalesce(sum(net_amount) FILTER (recent), 0)::DECIMAL(18, 2) AS monetary_last_2_years
    FROM lines
    GROUP BY ALL
), scores AS (
    SELECT
        *,
        round_even(freq_3to5_years * 0.5 + freq_last_2_years, 0)::BIGINT AS freq_5_years,
        round_even(monetary_3to5_years * 0.5 + monetary_last_2_years, 0)::DECIMAL(18, 2) AS monetary_5_years,
        coalesce(as_of - recency, 9999)::INTEGER AS recency_days,
        (1 + (monetary_5_years >= 100)::INT + (monetary_5_years >= 200)::INT
           + (monetary_5_years >= 500)::INT + (monetary_5_years >= 1000)::INT) AS m_score,
        (1 + (freq_5_years > 1)::INT + (freq_5_years > 3)::INT
           + (freq_5_years > 6)::INT + (freq_5_years > 15)::INT) AS f_score,
        (5 - (recency_days > 30)::INT - (recency_days > 90)::INT
           - (recency_days > 180)::INT - (recency_days > 365)::INT) AS r_score
    FROM metrics
)
SELECT scored.*, if(monetary = 0, '13-Interessenten', label) AS customer_segment
FROM (SELECT *, [1, 2, 2, 2, 3, 4, 4, 4, 5][m_score + f_score - 1] AS mf_score FROM scores) AS scored
JOIN segment_grid USING (mf_score, r_score)
