SELECT
    country_code, customer_id, frequency, monetary, recency, r_score, f_score, m_score, mf_score, customer_segment
FROM rfm_today
