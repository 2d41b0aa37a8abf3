WITH $_main_stages
SELECT platform, raw_branch, batch_date, pay_date, branch, branch_id, segment, expected_amount,
       mapping
FROM expectations
