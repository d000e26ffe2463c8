WITH totals AS (
    SELECT
        country_code,
        make_date(year(transaction_date), if(month(transaction_date) > 6, 7, 1), 1) AS half_year_start,
        sum(gross_amount)::DECIMAL(18, 2) AS gross_sales,
        sum(coalesce(tax1, 0) + coalesce(tax2, 0) + coalesce(tax3, 0))::DECIMAL(18, 2) AS taxes,
        sum(net_amount)::DECIMAL(18, 2) AS net_sales,
        sum(if(gross_amount < 0, net_amount, 0))::DECIMAL(18, 2) AS refunds,
        count(DISTINCT customer_id) AS buyers
    FROM typed_transactions
    WHERE transaction_date IS NOT NULL AND gross_amount IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, earlier.net_sales AS prior_year_net
FROM totals
LEFT JOIN totals AS earlier
    ON earlier.country_code = totals.country_code AND earlier.half_year_start + INTERVAL 1 YEAR = totals.half_year_start
