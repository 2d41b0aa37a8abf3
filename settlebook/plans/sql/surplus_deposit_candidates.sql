WITH $_main_stages,
offers AS (
    SELECT bank_ref, pay_date, bank_amount, p.trace, p.expected_amount,
           abs(bank_amount - p.expected_amount) AS gap,
           row_number() OVER (PARTITION BY bank_ref ORDER BY gap, p.trace, p.expected_amount) AS k
    FROM vouchers
    LEFT JOIN (SELECT DISTINCT pay_date, trace, expected_amount FROM unpaid
        WHERE trace IS NOT NULL) p
    USING (pay_date)
    WHERE outcome = 'surplus'
)
SELECT bank_ref, if(trace IS NULL, 0, k)::INT AS choice, pay_date, bank_amount, trace,
       expected_amount, gap
FROM offers
WHERE k <= 3
