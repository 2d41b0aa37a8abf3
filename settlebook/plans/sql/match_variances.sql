SELECT platform, $_pair_columns, outcome, variance, status
FROM (SELECT *, bank_ref::BIGINT AS bank_id FROM ($settlement_vouchers))
WHERE outcome NOT IN ('pending', 'surplus')
