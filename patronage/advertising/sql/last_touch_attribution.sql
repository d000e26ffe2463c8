SELECT *, (order_date - contact_date)::INTEGER AS days_before
FROM order_touches
QUALIFY row_number() OVER (PARTITION BY country_code, customer_id, order_id ORDER BY contact_date DESC, media_code) = 1
