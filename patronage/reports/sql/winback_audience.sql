SELECT
    country_code, customer_id, customer_segment,
    translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_address,
    monetary
FROM rfm_today
JOIN (
    SELECT
        country_code, customer_id,
        coalesce(arg_min(email_address, row_seq) FILTER (is_primary = 'Y'), arg_min(email_address, row_seq)) AS address
    FROM typed_emails
    WHERE email_address LIKE '%@%'
    GROUP BY ALL
) USING (country_code, customer_id)
SEMI JOIN (FROM customer_consents WHERE has_consent) USING (country_code, customer_id)
SEMI JOIN (FROM typed_preferences WHERE email_type IN ('newsletter', 'promotional')) USING (country_code, customer_id)
ANTI JOIN (FROM customer_contacts WHERE contact_date >= DATE '2025-09-01') USING (country_code, customer_id)
WHERE left(customer_segment, 2) IN ('03', '05', '06')
