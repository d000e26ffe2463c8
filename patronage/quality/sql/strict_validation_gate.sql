SELECT
    source_table, country_code,
    count(row_seq) AS rows_read,
    count(row_seq) - count(offends) AS rows_accepted,
    count(offends) AS rows_quarantined,
    CASE WHEN rows_read = 0 THEN 'missing' WHEN rows_quarantined = 0 THEN 'clean' ELSE 'dirty' END AS status
FROM (
    SELECT country_code, unnest([
        'customer_addresses', 'customer_transactions', 'customer_emails',
        'advertising_data', 'email_preferences', 'customer_groups']) AS source_table
    FROM (SELECT DISTINCT country_code FROM raw_rows)
)
LEFT JOIN raw_rows USING (source_table, country_code)
LEFT JOIN (SELECT DISTINCT source_table, row_seq, true AS offends FROM contract_violations)
    USING (source_table, row_seq)
GROUP BY source_table, country_code
