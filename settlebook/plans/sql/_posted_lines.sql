SELECT bank_ref, platform, pay_date, branch_id, segment, branch, account_code, account_name,
       if(debited, v.bank_amount, 0) AS debit, if(debited, 0, v.bank_amount) AS credit,
       mapping, line_type, outcome, status,
       if(debited, v.bank_amount, NULL) AS bank_amount,
       if(debited, NULL, v.expected_amount) AS expected_amount,
       if(debited = (variance < 0), variance, 0) AS variance_signed,
       abs(variance_signed) AS variance_applied, total_bank, total_expected, total_variance, trace
FROM ($_vouchers_with_totals) v,
     (VALUES (true, 'bank_debit'), (false, 'platform_credit')) sides(debited, line_type),
     (FROM ledger_accounts WHERE active = 1)
WHERE if(debited, account_key = 'BANK' AND status <> 'pending',
         upper(trim(account_key, ' ')) = platform)
