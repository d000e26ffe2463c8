WITH required(source_table, column_name) AS (
    SELECT 'customer_addresses', unnest([
        'customer_id', 'salutation', 'title', 'first_name', 'last_name', 'source', 'postal_code', 'city',
        'marketing_consent', 'phone', 'registration_date', 'birth_date'])
    UNION ALL SELECT 'customer_transactions', unnest([
        'customer_id', 'invoice_number', 'order_number', 'customer_reference', 'transaction_date',
        'gross_amount', 'tax1', 'tax2', 'tax3'])
    UNION ALL SELECT 'customer_emails', unnest(['customer_id', 'email_address', 'is_primary'])
    UNION ALL SELECT 'advertising_data', unnest(['customer_id', 'advertising_date', 'media_code'])
    UNION ALL SELECT 'email_preferences', unnest(['customer_id', 'email_type'])
    UNION ALL SELECT 'customer_groups', unnest(['customer_id', 'customer_group'])
), sizes AS (
    SELECT source_table, country_code, sum(copies)::BIGINT AS total_rows, sum(copies - 1)::BIGINT AS duplicate_rows
    FROM (SELECT * EXCLUDE (row_seq), count(*) AS copies FROM raw_rows GROUP BY ALL)
    GROUP BY ALL
), filled AS (
    SELECT source_table, country_code, column_name, count(*) AS filled_rows
    FROM raw_rows UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (source_table, row_seq, country_code))))
    GROUP BY ALL
)
SELECT
    source_table, country_code, column_name,
    source_table = 'customer_transactions' AND column_name = 'customer_id' AS is_missing,
    if(is_missing, NULL, total_rows - coalesce(filled_rows, 0)) AS null_count,
    total_rows, duplicate_rows
FROM sizes
JOIN required USING (source_table)
LEFT JOIN filled USING (source_table, country_code, column_name)
