WITH runs AS (
    FROM ($_main_run)
    UNION ALL
    SELECT * REPLACE ('legacy' AS run, true AS fanout) FROM ($_main_run)
),
$_stages
SELECT o.outcome AS legacy_outcome, n.outcome, count(*) AS deposits,
       count(*) FILTER (o.trace = n.trace) AS same_trace, sum(n.bank_amount) AS bank_amount
FROM vouchers o JOIN vouchers n USING (bank_ref)
WHERE o.run = 'legacy' AND n.run = 'main'
GROUP BY ALL
