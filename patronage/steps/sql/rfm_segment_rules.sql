SELECT country_code, customer_id, mf_score, r_score, label AS segment_by_scores
FROM rfm_today
JOIN segment_grid USING (mf_score, r_score)
