WITH kinds AS (
    SELECT * EXCLUDE (row_seq), min(row_seq) AS row_seq, count(*) AS copies FROM customer_transactions GROUP BY ALL
), judged AS (
    SELECT
        kinds.country_code, copies, net_amount,
        row_seq IN (SELECT row_seq FROM contract_violations WHERE source_table = 'customer_transactions') AS invalid
    FROM kinds
    JOIN typed_transactions USING (row_seq)
)
SELECT
    country_code,
    sum(copies)::BIGINT AS rows_read,
    sum(copies - 1)::BIGINT AS rows_repeated,
    count(*) FILTER (invalid) AS rows_quarantined,
    count(*) FILTER (NOT invalid) AS rows_accepted,
    coalesce(sum(net_amount) FILTER (NOT invalid), 0)::DECIMAL(18, 2) AS accepted_net
FROM judged
GROUP BY ALL
