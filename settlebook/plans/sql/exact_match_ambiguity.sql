WITH $_main_stages,
wanted AS (
    SELECT pay_date, expected_amount AS amount, count(DISTINCT branch) AS branches,
           count(*) AS expectations
    FROM owed GROUP BY ALL
),
paid AS (SELECT pay_date, bank_amount AS amount, count(*) AS deposits FROM deposits GROUP BY ALL)
SELECT *, least(expectations, deposits) AS pairs,
       amount * greatest(expectations - deposits, 0) AS unpaired_amount
FROM wanted JOIN paid USING (pay_date, amount)
WHERE branches > 1
