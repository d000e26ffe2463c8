SELECT
    country_code, customer_id,
    CASE
        WHEN least(r_score, f_score, m_score) > 3 THEN 'Champions'
        WHEN least(r_score, f_score, m_score) = 3 THEN 'Loyal Customers'
        WHEN least(r_score, f_score) > 1 THEN 'Potential Loyalists'
        WHEN r_score > 2 THEN 'New Customers'
        WHEN f_score > 2 THEN 'At Risk'
        ELSE 'Lost Customers'
    END AS customer_group
FROM rfm_scores
