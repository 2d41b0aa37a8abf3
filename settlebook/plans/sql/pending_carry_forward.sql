WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY branch ORDER BY batch_date) AS k
    FROM ($expected_payouts)
    WHERE branch IS NOT NULL AND expected_amount IS NOT NULL
),
carry(branch, k, carried_in) AS (
    SELECT branch, k, 0::DECIMAL(18, 2) FROM numbered WHERE k = 1
    UNION ALL
    SELECT branch, k + 1, least(carried_in + expected_amount, 0)
    FROM carry JOIN numbered USING (branch, k)
)
SELECT branch, batch_date, pay_date, expected_amount, carried_in,
       greatest(carried_in + expected_amount, 0) AS payable,
       least(carried_in + expected_amount, 0) AS carried_out
FROM numbered JOIN carry USING (branch, k)
