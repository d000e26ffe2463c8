SELECT *
FROM latest_advertising
NATURAL JOIN (SELECT country_code, customer_id, count(*) AS row_count FROM typed_advertising GROUP BY ALL)
