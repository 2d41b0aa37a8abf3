WITH $_main_stages
SELECT pay_date, platform, branch, branch_id, segment, mapping, trace, NULL::VARCHAR AS bank_ref,
       'pending' AS outcome, NULL::DECIMAL(18, 2) AS bank_amount, expected_amount
FROM expectations
WHERE expected_amount <= 0
