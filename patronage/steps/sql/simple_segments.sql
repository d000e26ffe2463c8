SELECT country_code, customer_id, r_score, f_score, m_score, customer_group
FROM rfm_scores
JOIN customer_groups_export USING (country_code, customer_id)
