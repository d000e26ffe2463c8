-- Joins first and sums afterwards, with sales cut off at the start of the recent period.
WITH metrics AS (
    SELECT
        country_code, customer_id,
        count(DISTINCT order_number) AS frequency,
        coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS monetary,
        max(transaction_date) AS recency,
        count(DISTINCT order_number) FILTER (older) AS freq_3to5_years,
        coalesce(sum(net_amount) FILTER (older), 0)::DECIMAL(18, 2) AS monetary_3to5_years,
        count(DISTINCT order_number) FILTER (recent) AS freq_last_2_years,
        coalesce(sum(net_amount) FILTER (recent), 0)::DECIMAL(18, 2) AS monetary_last_2_years
    FROM typed_addresses
    LEFT JOIN (
        SELECT
            *,
            transaction_date BETWEEN DATE '2020-07-01' AND DATE '2023-06-30' AS older,
            transaction_date = DATE '2023-07-01' AS recent
        FROM typed_transactions
        WHERE transaction_date <= DATE '2023-07-01'
    ) USING (country_code, customer_id)
    LEFT JOIN typed_preferences USING (country_code, customer_id)
    GROUP BY ALL
), scores AS (
    SELECT
        *,
        round_even(freq_3to5_years * 0.5 + freq_last_2_years, 0)::BIGINT AS freq_5_years,
        round_even(monetary_3to5_years * 0.5 + monetary_last_2_years, 0)::DECIMAL(18, 2) AS monetary_5_years,
        coalesce(DATE '2025-09-30' - recency, 9999)::INTEGER AS recency_days,
        (1 + (monetary_5_years >= 100)::INT + (monetary_5_years >= 200)::INT
           + (monetary_5_years >= 500)::INT + (monetary_5_years >= 1000)::INT) AS m_score,
        (1 + (freq_5_years > 1)::INT + (freq_5_years > 3)::INT
           + (freq_5_years > 6)::INT + (freq_5_years > 15)::INT) AS f_score,
        1 AS r_score,
        [1, 2, 2, 2, 3, 4, 4, 4, 5][m_score + f_score - 1] AS mf_score
    FROM metrics
)
SELECT
    country_code, customer_id, email_type, registration_date, scores.* EXCLUDE (country_code, customer_id),
    if(scores.monetary = 0, '13-Interessenten', label) AS customer_segment, customer_group
FROM scores
JOIN segment_grid USING (mf_score, r_score)
JOIN rfm_segments USING (country_code, customer_id)
