SELECT
    country_code, customer_id,
    arg_min(salutation, row_seq) AS salutation,
    arg_min(first_name, row_seq) AS first_name,
    arg_min(last_name, row_seq) AS last_name,
    arg_min(age_group, row_seq) AS age_group,
    arg_min(city, row_seq) AS city,
    arg_min(registration_date, row_seq) AS registration_date,
    arg_min(source_name, row_seq) AS source_name,
    arg_min(channel_type, row_seq) AS channel_type,
    min(country) AS country,
    count(*) AS address_rows
FROM clean_addresses
WHERE customer_id IS NOT NULL
GROUP BY ALL
