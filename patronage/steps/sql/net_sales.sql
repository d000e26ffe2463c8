SELECT row_seq, country_code, gross_amount, tax1, tax2, tax3, net_amount FROM typed_transactions
