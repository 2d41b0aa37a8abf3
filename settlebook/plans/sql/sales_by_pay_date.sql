WITH $_main_stages
SELECT order_id, branch, payout, sale_date, batch_date, due_date, pay_date
FROM sales JOIN schedule USING (due_date)
