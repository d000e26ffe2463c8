SELECT
    row_seq, country_code, transaction_date,
    make_date(year(transaction_date) - 5, if(month(transaction_date) > 6, 7, 1), 1) AS older_start,
    make_date(year(transaction_date) - 2, if(month(transaction_date) > 6, 7, 1), 1) AS recent_start
FROM typed_transactions
