SELECT
    *,
    EXISTS (
        FROM customer_orders AS o
        WHERE o.country_code = c.country_code AND o.customer_id = c.customer_id
            AND order_date - contact_date BETWEEN 1 AND 30
    ) AS answered
FROM customer_contacts AS c
