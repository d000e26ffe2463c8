SELECT * FROM join_period_metrics ANTI JOIN transactions_until_cutoff USING (country_code, customer_id)
