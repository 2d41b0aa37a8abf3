WITH $_main_stages, $_open_payouts,
bundles AS (
    SELECT pay_date, branch, count(*) AS payouts, min(batch_date) AS first_batch_date,
           max(batch_date) AS last_batch_date, sum(amount) AS amount
    FROM open_payouts
    GROUP BY ALL
    HAVING payouts > 1
),
paid AS (SELECT bank_id, pay_date, bank_amount AS amount FROM deposits_after_exact)
SELECT bank_id, pay_date, branch, payouts, first_batch_date, last_batch_date, amount
FROM (SELECT *, rank() OVER (PARTITION BY pay_date, amount ORDER BY bank_id) k FROM paid)
JOIN (SELECT *, rank() OVER (PARTITION BY pay_date, amount ORDER BY branch) k FROM bundles)
USING (pay_date, amount, k)
