WITH $_main_stages
SELECT branch, batch_date, pay_date, expected_amount FROM batches
