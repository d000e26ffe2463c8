-- Each dated order with every contact 1 to 30 days before it.
SELECT o.*, contact_date, media_code
FROM customer_orders AS o
LEFT JOIN customer_contacts AS c
    ON c.country_code = o.country_code AND c.customer_id = o.customer_id AND order_date - contact_date BETWEEN 1 AND 30
