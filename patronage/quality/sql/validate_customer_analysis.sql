SELECT
    country_code,
    unnest(['customer_id', 'salutation', 'first_name', 'last_name',
            'age_group', 'city', 'total_net_sales', 'country']) AS column_name,
    false AS is_missing,
    count(*) - unnest([count(customer_id), count(salutation), count(first_name), count(last_name),
                       count(age_group), count(city), count(total_net_sales), count(country)]) AS null_count,
    count(*) AS total_rows,
    count(*) - count(DISTINCT whole_row) AS duplicate_rows
FROM customer_analysis AS whole_row
GROUP BY country_code
