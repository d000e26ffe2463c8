SELECT row_seq, coalesce(COLUMNS(* EXCLUDE (row_seq))::VARCHAR, '') FROM typed_addresses
