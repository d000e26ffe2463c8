SELECT country_code, customer_id, freq_5_years, monetary_5_years, recency_days, m_score, f_score, r_score, mf_score
FROM rfm_today
