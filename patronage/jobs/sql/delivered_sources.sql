-- The configured countries and all others that occur, each with the sources that have rows for it.
SELECT country_code, list(DISTINCT source_table) AS sources, count(*) > count(source_table) AS is_configured
FROM (
    SELECT country_code, source_table FROM raw_rows
    UNION ALL SELECT unnest(['F01', 'F02', 'F03', 'F04']), NULL
)
GROUP BY ALL
