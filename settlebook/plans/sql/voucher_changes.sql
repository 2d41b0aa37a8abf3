WITH runs AS (
    FROM ($_main_run)
    UNION ALL
    SELECT * REPLACE ('closed' AS run, TIMESTAMP '2024-03-01' AS loaded_before) FROM ($_main_run)
),
$_stages
SELECT bank_ref, o.pay_date, o.bank_amount, o.outcome AS old_outcome, n.outcome AS new_outcome,
       o.trace AS old_trace, n.trace AS new_trace,
       o.expected_amount AS old_expected_amount, n.expected_amount AS new_expected_amount
FROM vouchers o JOIN vouchers n USING (bank_ref)
WHERE o.run = 'closed' AND n.run = 'main'
  AND (o.outcome <> n.outcome OR o.trace IS DISTINCT FROM n.trace
       OR o.expected_amount IS DISTINCT FROM n.expected_amount)
