SELECT * FROM typed_transactions WHERE transaction_date <= DATE '2025-09-30'
