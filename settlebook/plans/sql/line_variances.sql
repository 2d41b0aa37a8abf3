SELECT pay_date, bank_ref, trace, line_type,
       if((line_type = 'bank_debit') = (variance < 0), variance, 0) AS variance_signed,
       abs(variance_signed) AS variance_applied
FROM ($settlement_vouchers), unnest(['bank_debit', 'platform_credit']) sides(line_type)
WHERE line_type = 'platform_credit' OR outcome <> 'pending'
