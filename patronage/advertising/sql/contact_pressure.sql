WITH spans AS (
    SELECT c.*, count(*) AS in_span
    FROM customer_contacts AS c
    JOIN customer_contacts AS earlier USING (country_code, customer_id)
    WHERE c.contact_date - earlier.contact_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT
    country_code, customer_id,
    count(*) AS contacts,
    count(DISTINCT media_code) AS media,
    max(in_span) AS peak_contacts,
    first(contact_date ORDER BY in_span DESC, contact_date) AS peak_end,
    has_consent
FROM spans
JOIN customer_consents USING (country_code, customer_id)
GROUP BY ALL
