WITH spending AS (
    SELECT category, id, count(*) AS report_rows, sum(r.amount) AS amount
    FROM ($payments_report) r
    WHERE id IS NOT NULL AND r.amount > 0 AND isfinite(r.amount)
    GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(amount, 2) DESC, id))::INT AS place,
       id, report_rows, amount, amount / sum(amount) OVER (PARTITION BY category) AS share
FROM spending
QUALIFY place <= 10
