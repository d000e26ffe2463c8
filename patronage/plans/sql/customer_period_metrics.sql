SELECT country_code, customer_id, freq_3to5_years, monetary_3to5_years, freq_last_2_years, monetary_last_2_years
FROM rfm_today
