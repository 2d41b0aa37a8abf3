WITH $_main_stages
SELECT $_pair_columns FROM exact_pairs
