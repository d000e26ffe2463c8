-- The rows of all six sources in one relation.
SELECT 'customer_addresses' AS source_table, * FROM customer_addresses
UNION ALL BY NAME SELECT 'customer_transactions' AS source_table, * FROM customer_transactions
UNION ALL BY NAME SELECT 'customer_emails' AS source_table, * FROM customer_emails
UNION ALL BY NAME SELECT 'advertising_data' AS source_table, * FROM advertising_data
UNION ALL BY NAME SELECT 'email_preferences' AS source_table, * FROM email_preferences
UNION ALL BY NAME SELECT 'customer_groups' AS source_table, * FROM customer_groups
