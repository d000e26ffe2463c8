-- The complete run's result, but for the wording of errors.
WITH outcomes AS (
    SELECT
        country_code,
        CASE
            WHEN NOT list_has_all(
                sources, ['customer_addresses', 'customer_transactions', 'customer_emails', 'advertising_data']
            ) THEN 'customer'
            WHEN NOT list_has_all(sources, ['email_preferences', 'customer_groups']) THEN 'rfm'
        END AS failed_stage
    FROM delivered_sources
)
SELECT
    outcomes.country_code, if(failed_stage IS NULL, 'ok', 'failed') AS status, failed_stage,
    if(status = 'ok', coalesce(total_rows, 0), NULL) AS analysis_rows,
    if(status = 'ok', coalesce(sales.total_customers, 0), NULL) AS total_customers,
    if(status = 'ok', coalesce(total_sales, 0), NULL) AS total_sales,
    if(status = 'ok', coalesce(sizes.total_customers, 0), NULL) AS rfm_customers,
    customer_segment AS largest_segment
FROM outcomes
LEFT JOIN sales_summary AS sales ON sales.country_code = outcomes.country_code AND failed_stage IS NULL
LEFT JOIN segment_distribution AS sizes ON sizes.country_code = sales.country_code AND size_rank = 1
