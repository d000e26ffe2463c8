SELECT row_seq, country_code, country FROM clean_addresses
