SELECT row_seq, country_code, age, age_group FROM clean_addresses
