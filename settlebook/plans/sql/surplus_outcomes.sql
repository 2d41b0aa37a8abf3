WITH $_main_stages
SELECT platform, pay_date, bank_id, bank_amount, mapping, outcome FROM outcomes
WHERE outcome = 'surplus'
