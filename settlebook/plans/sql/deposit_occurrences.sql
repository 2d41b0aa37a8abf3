WITH $_main_stages
SELECT platform, pay_date, bank_id, bank_amount,
       row_number() OVER (PARTITION BY pay_date, bank_amount ORDER BY bank_id) AS occurrence
FROM deposits
