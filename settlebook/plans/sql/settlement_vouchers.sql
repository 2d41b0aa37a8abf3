WITH $_main_stages
SELECT * EXCLUDE (run) FROM vouchers
