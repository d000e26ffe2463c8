-- The pseudonymous export, but for the pseudonyms.
SELECT
    country_code, age_group,
    if(count(*) OVER (PARTITION BY country_code, city, age_group) < 5, NULL, city) AS city,
    source_name, customer_segment, frequency, monetary
FROM customer_profiles
JOIN rfm_today USING (country_code, customer_id)
