SELECT row_seq, country_code, birth_date, age FROM clean_addresses
