miss, gap, bank_id, trace NULLS FIRST, expected_amount, branch_id NULLS FIRST, segment NULLS FIRST
