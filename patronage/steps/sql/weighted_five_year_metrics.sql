SELECT periods.*, freq_5_years, monetary_5_years
FROM customer_period_metrics AS periods
JOIN rfm_scores USING (country_code, customer_id)
