SELECT country_code, customer_id, coalesce(arg_max(marketing_consent, row_seq) = 'Y', false) AS has_consent
FROM typed_addresses
WHERE customer_id IS NOT NULL
GROUP BY ALL
