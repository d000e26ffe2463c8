SELECT country_code, customer_id, monetary_5_years, m_score FROM rfm_today
