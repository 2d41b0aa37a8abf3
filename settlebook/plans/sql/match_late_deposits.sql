WITH $_main_stages, $_open_payouts
SELECT bank_id, trace, p.pay_date, d.pay_date AS posted_on,
       (d.pay_date - p.pay_date)::INT AS days_late, amount
FROM deposits_after_exact d JOIN open_payouts p ON bank_amount = amount
WHERE days_late BETWEEN 1 AND 7
QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY days_late, trace) = 1
    AND row_number() OVER (PARTITION BY trace, amount ORDER BY days_late, bank_id) = 1
