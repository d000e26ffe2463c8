SELECT * FROM join_transactions WHERE order_number IS NULL
