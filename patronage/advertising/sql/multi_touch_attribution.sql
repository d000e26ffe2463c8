SELECT
    country_code, year(order_date)::INTEGER AS order_year, media_code,
    count(DISTINCT (customer_id, order_id)) AS touched_orders,
    sum(1 / touches) AS credited_orders,
    sum(order_value::DOUBLE / touches) AS credited_net
FROM (SELECT *, count(*) OVER (PARTITION BY country_code, customer_id, order_id) AS touches FROM order_touches)
GROUP BY ALL
