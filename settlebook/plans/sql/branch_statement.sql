WITH $_main_stages,
due AS (
    SELECT branch, pay_date, coalesce(sum(expected_amount), 0) AS expected
    FROM expectations
    WHERE branch IS NOT NULL AND pay_date >= DATE '2024-01-01'
    GROUP BY ALL
),
entries AS (
    SELECT branch, pay_date, expected, coalesce(sum(bank_amount), 0) AS received,
           coalesce(sum(-variance) FILTER (status = 'ok_fee'), 0) AS fees
    FROM due LEFT JOIN vouchers USING (branch, pay_date)
    GROUP BY ALL
)
SELECT *, sum(expected - received - fees) OVER (PARTITION BY branch
    ORDER BY pay_date) AS outstanding
FROM entries
