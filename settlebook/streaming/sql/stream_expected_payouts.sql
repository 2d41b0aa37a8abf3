WITH $_main_stages
SELECT branch, batch_date, pay_date, expected_amount, order_rows FROM batches
