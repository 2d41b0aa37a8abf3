WITH $_main_stages,
settled AS (
    SELECT e.raw_branch, e.batch_date, e.pay_date, e.expected_amount,
           count(DISTINCT bank_id) AS found, min(bank_id) AS first_bank_id
    FROM expectations e LEFT JOIN pairs USING (trace)
    WHERE e.pay_date >= DATE '2024-01-01'
    GROUP BY ALL
)
SELECT order_id, raw_branch, payout, b.batch_date, pay_date, found AS deposits, first_bank_id,
       CASE WHEN raw_branch IS NULL THEN 'untraceable'
            WHEN expected_amount IS NULL THEN 'no_amount'
            WHEN expected_amount <= 0 THEN 'pending'
            WHEN found > 0 THEN 'paid'
            ELSE 'unpaid' END AS state
FROM sales s JOIN settled b
ON branch IS NOT DISTINCT FROM raw_branch AND s.batch_date = b.batch_date
