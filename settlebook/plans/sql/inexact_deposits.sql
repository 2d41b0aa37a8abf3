WITH $_main_stages
SELECT bank_id, platform, pay_date, bank_amount FROM deposits_after_exact
