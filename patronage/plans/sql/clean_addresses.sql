SELECT
    row_seq, country_code, customer_id,
    CASE regexp_replace(regexp_replace(salutation, '^0+', ''), '\.0$', '')
        WHEN '1' THEN 'Mr.' WHEN '2' THEN 'Ms.' WHEN '3' THEN 'Mr./Ms.' WHEN '4' THEN 'Company'
        WHEN '5' THEN 'Company Address' WHEN '6' THEN 'Miss' WHEN '7' THEN 'Family' WHEN 'X' THEN 'Diverse'
        ELSE ''
    END AS salutation,
    first_name, last_name, city, registration_date, birth_date,
    (2025 - year(birth_date) - (month(birth_date) > 9)::INTEGER)::INTEGER AS age,
    CASE
        WHEN age > 65 THEN '65+' WHEN age > 50 THEN '51-65' WHEN age > 30 THEN '31-50'
        WHEN age > 18 THEN '19-30' WHEN age IS NOT NULL THEN '0-18' ELSE 'Unknown'
    END AS age_group,
    CASE
        WHEN folded LIKE '%offline%' THEN 'Offline' WHEN folded LIKE '%social%' THEN 'Social Media'
        WHEN folded LIKE '%newsletter%' THEN 'Newsletter' WHEN folded LIKE '%google%' THEN 'Google'
        WHEN folded LIKE '%amazon%' THEN 'Amazon' ELSE ''
    END AS source_name,
    CASE WHEN source_name IN ('', 'Offline') THEN source_name ELSE 'Online' END AS channel_type,
    CASE country_code
        WHEN 'F01' THEN 'DE' WHEN 'F02' THEN 'FR' WHEN 'F03' THEN 'AT' WHEN 'F04' THEN 'CH' ELSE country_code
    END AS country
FROM (
    SELECT *, translate(source, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM typed_addresses
)
