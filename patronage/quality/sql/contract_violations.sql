WITH checks AS (
    SELECT source_table, row_seq, raw.country_code, unnest([
        {
            'column_name': if(source_table = 'customer_transactions', 'customer_reference', 'customer_id'),
            'rule': if(typed.customer_id IS NULL, 'missing_id', 'bad_id'),
            'raw_value': coalesce(raw.customer_id, raw.customer_reference),
            'holds': coalesce(regexp_full_match(typed.customer_id, '[0-9]{10}'), false)
        },
        ('registration_date', 'bad_date', raw.registration_date, typed.registration_date IS NOT NULL),
        ('birth_date', 'bad_date', raw.birth_date, typed.birth_date IS NOT NULL),
        ('transaction_date', 'bad_date', raw.transaction_date, typed.transaction_date IS NOT NULL),
        ('advertising_date', 'bad_date', raw.advertising_date, typed.advertising_date IS NOT NULL),
        ('gross_amount', 'bad_amount', raw.gross_amount, typed.gross_amount IS NOT NULL),
        ('tax1', 'bad_amount', raw.tax1, typed.tax1 IS NOT NULL),
        ('tax2', 'bad_amount', raw.tax2, typed.tax2 IS NOT NULL),
        ('tax3', 'bad_amount', raw.tax3, typed.tax3 IS NOT NULL),
        ('marketing_consent', 'bad_code', raw.marketing_consent, raw.marketing_consent IN ('Y', 'N')),
        ('is_primary', 'bad_code', raw.is_primary, raw.is_primary IN ('Y', 'N')),
        ('salutation', 'bad_code', raw.salutation, regexp_full_match(raw.salutation, '0*[1-7X](\.0)?'))
    ], recursive := true)
    FROM raw_rows AS raw
    JOIN typed_rows AS typed USING (source_table, row_seq)
)
SELECT source_table, row_seq, column_name, country_code, rule, raw_value
FROM checks
WHERE NOT holds AND (raw_value IS NOT NULL OR rule = 'missing_id')
