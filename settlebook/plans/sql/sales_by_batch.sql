WITH $_main_stages
SELECT order_id, branch, payout, sale_date, batch_date FROM sales
