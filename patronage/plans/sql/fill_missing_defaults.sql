SELECT
    row_seq, country_code,
    coalesce(t.invoice_number, '') AS invoice_number,
    coalesce(t.order_number, '') AS order_number,
    coalesce(t.customer_reference, '') AS customer_reference,
    transaction_date,
    coalesce(t.gross_amount, 0) AS gross_amount,
    coalesce(t.tax1, 0) AS tax1, coalesce(t.tax2, 0) AS tax2, coalesce(t.tax3, 0) AS tax3,
    (coalesce(t.gross_amount, 0) - coalesce(t.tax1, 0) - coalesce(t.tax2, 0) - coalesce(t.tax3, 0))
        ::DECIMAL(18, 2) AS net_amount,
    (7 - list_count([t.invoice_number, t.order_number, t.customer_reference])
       - list_count([t.gross_amount, t.tax1, t.tax2, t.tax3]))::INTEGER AS filled_values
FROM typed_transactions AS t
