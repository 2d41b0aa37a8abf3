SELECT pay_date, bank_ref, trace, line_type, account_code, debit, credit FROM ($settlement_journal)
