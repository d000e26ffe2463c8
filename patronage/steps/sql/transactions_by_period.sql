SELECT *, if(transaction_date < DATE '2023-07-01', 'older', 'recent') AS period
FROM typed_transactions
WHERE transaction_date BETWEEN DATE '2020-07-01' AND DATE '2025-09-29'
