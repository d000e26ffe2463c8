WITH RECURSIVE held AS (
    SELECT country_code, customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS value
    FROM typed_addresses
    WHERE customer_id IS NOT NULL AND length(value) >= 7
    UNION
    SELECT
        country_code, customer_id,
        translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM typed_emails
    JOIN customer_accounts USING (country_code, customer_id)
    WHERE email_address LIKE '%@%'
), usable AS (
    FROM held QUALIFY count(*) OVER (PARTITION BY country_code, value) <= 20
), links AS (
    SELECT country_code, one.customer_id AS here, other.customer_id AS there
    FROM usable AS one JOIN usable AS other USING (country_code, value)
), reached AS (
    SELECT country_code, customer_id, customer_id AS here FROM customer_accounts
    UNION
    SELECT country_code, customer_id, there FROM reached JOIN links USING (country_code, here)
)
SELECT country_code, customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
