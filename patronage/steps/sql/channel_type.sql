SELECT row_seq, country_code, source_name, channel_type FROM clean_addresses
