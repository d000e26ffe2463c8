-- The rows of all six sources with cleaned ids, dates, amounts and net.
SELECT *, (gross_amount - coalesce(tax1, 0) - coalesce(tax2, 0) - coalesce(tax3, 0))::DECIMAL(18, 2) AS net_amount
FROM (
    SELECT
        * EXCLUDE (
            customer_id, bare, registration_date, birth_date, transaction_date, advertising_date,
            gross_amount, tax1, tax2, tax3
        ),
        CASE
            WHEN source_table = 'customer_transactions' THEN substr(customer_reference, 3, 10)
            WHEN length(bare) >= 10 THEN bare
            WHEN left(bare, 1) IN ('+', '-') THEN left(bare, 1) || lpad(substr(bare, 2), 9, '0')
            ELSE lpad(bare, 10, '0')
        END AS customer_id,
        CASE
            WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}-\d{2}-\d{2}')
                AND year(try_cast(COLUMNS('_date$') AS DATE)) BETWEEN 1678 AND 2261
            THEN try_cast(COLUMNS('_date$') AS DATE)
        END,
        CASE
            WHEN regexp_full_match(COLUMNS('^(gross_amount|tax\d)$'), '[+-]?\d{1,12}(\.\d+)?')
            THEN try_cast(COLUMNS('^(gross_amount|tax\d)$') AS DECIMAL(18, 2))
        END
    FROM (SELECT *, regexp_replace(customer_id, '\.0$', '') AS bare FROM raw_rows)
)
