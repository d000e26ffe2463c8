SELECT * EXCLUDE (as_of) FROM rfm_by_date WHERE as_of = DATE '2025-09-30'
