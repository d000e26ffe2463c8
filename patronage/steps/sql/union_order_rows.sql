SELECT * FROM customer_analysis
