SELECT
    coalesce(country, '(all)') AS country,
    coalesce(order_year, '(all)') AS order_year,
    coalesce(channel_type, '(all)') AS channel_type,
    coalesce(age_group, '(all)') AS age_group,
    count(DISTINCT (country_code, customer_id)) AS customers,
    count(order_id) AS order_count,
    sum(total_net_sales)::DECIMAL(18, 2) AS net_sales
FROM (SELECT *, coalesce(year(order_date)::VARCHAR, 'unknown') AS order_year FROM customer_analysis) AS a
GROUP BY CUBE (a.country, a.order_year, a.channel_type, a.age_group)
HAVING count(*) > 0
