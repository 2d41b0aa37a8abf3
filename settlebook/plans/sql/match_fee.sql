WITH $_main_stages
SELECT $_pair_columns FROM fee_pairs
