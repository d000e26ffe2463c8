WITH waits AS (
    SELECT
        country_code, source_name,
        days[2] IS NOT NULL AS came_back,
        coalesce(days[2], DATE '2025-09-30') - days[1] AS duration
    FROM (
        SELECT country_code, customer_id, list(DISTINCT order_date ORDER BY order_date) AS days
        FROM customer_orders
        WHERE order_date <= DATE '2025-09-30'
        GROUP BY ALL
    )
    JOIN customer_profiles USING (country_code, customer_id)
), steps AS (
    SELECT
        country_code, source_name, duration, count(*) AS size, count(*) FILTER (came_back) AS returns,
        (
            SELECT count(*) FROM waits AS other
            WHERE other.country_code = waits.country_code AND other.source_name = waits.source_name
                AND other.duration >= waits.duration
        ) AS at_risk,
        unnest([30, 90, 180, 365]) AS horizon_days
    FROM waits
    GROUP BY country_code, source_name, duration
)
SELECT
    country_code, source_name, horizon_days,
    sum(size)::BIGINT AS buyers,
    sum(if(duration <= horizon_days, returns, 0))::BIGINT AS repurchased,
    1 - product(if(duration <= horizon_days, 1 - returns / at_risk, 1)) AS repurchase_share
FROM steps
GROUP BY ALL
