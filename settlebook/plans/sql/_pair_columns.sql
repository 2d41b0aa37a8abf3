bank_id, pay_date, branch, branch_id, segment, mapping, trace, bank_amount, expected_amount
