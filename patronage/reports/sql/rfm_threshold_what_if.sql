WITH rescored AS (
    SELECT 'monetary' AS scenario, * REPLACE (
        1 + len([edge FOR edge IN [150, 300, 750, 1500] IF monetary_5_years >= edge]) AS m_score
    ) FROM rfm_today
    UNION ALL SELECT 'frequency', * REPLACE (
        1 + len([edge FOR edge IN [1, 2, 4, 10] IF freq_5_years > edge]) AS f_score
    ) FROM rfm_today
    UNION ALL SELECT 'recency', * REPLACE (
        5 - len([edge FOR edge IN [60, 180, 365, 730] IF recency_days > edge]) AS r_score
    ) FROM rfm_today
)
SELECT
    scenario, country_code, customer_segment AS current_segment,
    if(monetary = 0, '13-Interessenten', label) AS new_segment,
    count(*) AS customers,
    sum(monetary)::DECIMAL(18, 2) AS monetary
FROM rescored
JOIN segment_grid AS grid
    ON grid.r_score = rescored.r_score AND grid.mf_score = round_even((m_score + f_score) / 2, 0)
GROUP BY ALL
