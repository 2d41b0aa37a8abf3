SELECT pay_date, platform, count(*) AS vouchers, sum(bank_amount) AS total_bank,
       coalesce(sum(expected_amount), 0) AS total_expected, sum(variance) AS total_variance
FROM ($settlement_vouchers)
GROUP BY ALL
