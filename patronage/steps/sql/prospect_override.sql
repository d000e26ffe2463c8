SELECT country_code, customer_id, monetary, segment_by_scores, customer_segment
FROM rfm_today
JOIN rfm_segment_rules USING (country_code, customer_id)
