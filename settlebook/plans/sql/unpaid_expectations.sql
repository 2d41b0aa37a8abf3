WITH $_main_stages
SELECT pay_date, batch_date, raw_branch, branch, branch_id, segment, mapping, trace, expected_amount
FROM unpaid
