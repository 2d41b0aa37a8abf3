SELECT * EXCLUDE (run), sum(bank_amount) OVER whole_day AS total_bank,
       sum(coalesce(expected_amount, 0)) OVER whole_day AS total_expected,
       sum(variance) OVER whole_day AS total_variance
FROM vouchers
WINDOW whole_day AS (PARTITION BY run, pay_date)
