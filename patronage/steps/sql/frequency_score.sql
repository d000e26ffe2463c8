SELECT country_code, customer_id, freq_5_years, f_score FROM rfm_today
