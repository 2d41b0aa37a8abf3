WITH $_main_stages
SELECT $_pair_columns FROM nearest_pairs
