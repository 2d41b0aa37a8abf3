WITH $_main_stages
SELECT platform, $_pair_columns, outcome FROM pairs
