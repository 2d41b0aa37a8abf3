WITH $_main_stages
SELECT bank_id, pay_date, bank_amount FROM deposits
