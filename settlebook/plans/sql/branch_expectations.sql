WITH $_main_stages
SELECT raw_branch, batch_date, pay_date, branch, branch_id, segment, mapping, trace, expected_amount
FROM expectations
