WITH laid_out AS (
    SELECT *, sum(abs(bank_amount)) OVER (ORDER BY pay_date, bank_id) AS cumulative_amount
    FROM ($platform_deposits)
),
points AS (
    SELECT unnest(range(12500, max(cumulative_amount)::BIGINT + 2, 50000)) AS point FROM laid_out
)
SELECT laid_out.*, count(*) AS hits
FROM laid_out
JOIN points ON point > cumulative_amount - abs(bank_amount) AND point <= cumulative_amount
GROUP BY ALL
