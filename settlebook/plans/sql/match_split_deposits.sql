WITH $_main_stages, $_open_payouts,
transfers AS (
    SELECT pay_date, transfer_ref, min(bank_id) AS first_bank_id, count(*) AS instalments,
           sum(bank_amount) AS amount
    FROM deposits_after_exact
    WHERE transfer_ref IS NOT NULL
    GROUP BY ALL
    HAVING instalments > 1
)
SELECT pay_date, transfer_ref, first_bank_id, instalments, trace, amount
FROM (SELECT *, rank() OVER (PARTITION BY pay_date, amount ORDER BY first_bank_id) k FROM transfers)
JOIN (SELECT *, rank() OVER (PARTITION BY pay_date, amount ORDER BY trace) k FROM open_payouts)
USING (pay_date, amount, k)
