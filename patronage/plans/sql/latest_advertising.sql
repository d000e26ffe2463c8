SELECT
    country_code, customer_id,
    max(advertising_date) AS last_advertising_date,
    last(media_code ORDER BY advertising_date NULLS FIRST, row_seq) FILTER (media_code IS NOT NULL)
        AS last_media_code
FROM typed_advertising
WHERE customer_id IS NOT NULL
GROUP BY ALL
