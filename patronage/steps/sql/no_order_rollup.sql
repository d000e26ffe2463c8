SELECT * EXCLUDE (order_id, order_date) FROM customer_analysis WHERE order_id IS NULL
