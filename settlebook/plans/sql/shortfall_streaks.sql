WITH days AS (
    SELECT branch, pay_date, sum(variance) FILTER (status = 'difference') AS net,
           row_number() OVER (PARTITION BY branch ORDER BY pay_date) AS k
    FROM ($settlement_vouchers)
    WHERE outcome IN ('exact', 'fee', 'nearest') AND branch IS NOT NULL
    GROUP BY branch, pay_date
),
short AS (
    SELECT *, k - row_number() OVER (PARTITION BY branch ORDER BY pay_date) AS streak
    FROM days WHERE net < 0
)
SELECT branch, min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date,
       count(*) AS pay_dates, -sum(net) AS shortfall
FROM short
GROUP BY branch, streak
HAVING pay_dates >= 3
