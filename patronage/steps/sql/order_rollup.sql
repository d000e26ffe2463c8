SELECT * FROM customer_analysis WHERE order_id IS NOT NULL
