WITH $_main_stages
SELECT order_id, branch, payout, sale_date, batch_date, due_date FROM sales
