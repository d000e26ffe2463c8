SELECT country_code, customer_id, m_score, f_score, mf_score FROM rfm_today
