-- The three totals are taken from the exports themselves.
WITH source AS (
    SELECT
        country_code,
        sum(net_amount) AS source_net,
        sum(net_amount) FILTER (customer_id IS NULL) AS no_id_net,
        sum(net_amount) FILTER (customer_id IS NOT NULL AND known.customer_id IS NULL) AS orphan_net,
        sum(net_amount) FILTER (known.customer_id IS NOT NULL AND transaction_date IS NULL) AS undated_net,
        sum(net_amount) FILTER (known.customer_id IS NOT NULL AND transaction_date > '2025-09-30') AS future_net
    FROM typed_transactions
    LEFT JOIN customer_accounts AS known USING (country_code, customer_id)
    GROUP BY ALL
), bridge AS (
    SELECT
        country_code, source_net, no_id_net, orphan_net, analysis_net, undated_net, future_net, rfm_net, inflated_net
    FROM source
    NATURAL LEFT JOIN (SELECT country_code, sum(total_net_sales) AS analysis_net FROM customer_analysis GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT country_code, sum(monetary) AS rfm_net FROM rfm_today GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT country_code, sum(net_amount) AS inflated_net FROM customer_detail GROUP BY ALL)
)
SELECT country_code, coalesce(COLUMNS('_net$'), 0)::DECIMAL(18, 2) FROM bridge
