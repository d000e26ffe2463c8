-- Sums over the joined detail rows, which is how sales came to be multiplied.
WITH sales AS (
    SELECT country_code, customer_id, order_number, coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS joined_net
    FROM customer_detail
    GROUP BY ALL
), media AS (
    SELECT country_code, customer_id, arg_max(media_code, row_seq) AS medium FROM typed_advertising GROUP BY ALL
)
SELECT a.* REPLACE (
    joined_net AS total_net_sales,
    if(order_id IS NULL, NULL, last_advertising_date) AS last_advertising_date,
    if(order_id IS NULL, NULL, medium) AS last_advertising_media
)
FROM customer_analysis AS a
LEFT JOIN media USING (country_code, customer_id)
JOIN sales
    ON sales.country_code = a.country_code AND sales.customer_id = a.customer_id
    AND order_number IS NOT DISTINCT FROM order_id
