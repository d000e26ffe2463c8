SELECT
    a.row_seq AS address_seq, e.row_seq AS email_seq, t.row_seq AS transaction_seq, a.country_code, a.customer_id,
    a.salutation, raw.title, a.first_name, a.last_name, raw.source, raw.postal_code, a.city,
    raw.marketing_consent, raw.phone, a.registration_date, a.birth_date, age, age_group, source_name, channel_type,
    email_address, is_primary,
    invoice_number, order_number, customer_reference, transaction_date, gross_amount, tax1, tax2, tax3, net_amount,
    last_advertising_date, last_media_code, country
FROM clean_addresses AS a
LEFT JOIN typed_emails AS e USING (country_code, customer_id)
LEFT JOIN typed_transactions AS t USING (country_code, customer_id)
LEFT JOIN latest_advertising USING (country_code, customer_id)
JOIN customer_addresses AS raw ON raw.row_seq = a.row_seq
