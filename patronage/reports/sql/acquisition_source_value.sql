WITH won AS (
    SELECT
        country_code, customer_id,
        translate(first(source ORDER BY row_seq), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code,
        arg_min(registration_date, row_seq) AS registered
    FROM typed_addresses
    WHERE customer_id IS NOT NULL
    GROUP BY country_code, customer_id
), valued AS (
    SELECT
        won.*,
        count(DISTINCT order_number) AS order_count,
        sum(net_amount) AS net,
        sum(net_amount) FILTER (transaction_date - registered BETWEEN 0 AND 364) AS first_year
    FROM won
    LEFT JOIN (FROM typed_transactions WHERE transaction_date <= DATE '2025-09-30') USING (country_code, customer_id)
    GROUP BY ALL
)
SELECT
    country_code,
    CASE
        WHEN contains(code, 'offline') THEN 'Offline' WHEN contains(code, 'social_media') THEN 'Social Media'
        WHEN contains(code, 'newsletter') THEN 'Newsletter' WHEN contains(code, 'google') THEN 'Google'
        WHEN contains(code, 'awin') THEN 'AWIN' WHEN contains(code, 'amazon') THEN 'Amazon' ELSE ''
    END AS source_name,
    year(registered)::INTEGER AS registration_year,
    count(*) AS customers,
    count(*) FILTER (order_count >= 1) AS buyers,
    count(*) FILTER (order_count >= 2) AS repeat_buyers,
    coalesce(sum(net), 0)::DECIMAL(18, 2) AS lifetime_net,
    coalesce(sum(first_year), 0)::DECIMAL(18, 2) AS first_year_net
FROM valued
GROUP BY ALL
