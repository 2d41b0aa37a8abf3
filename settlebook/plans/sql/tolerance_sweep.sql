WITH runs AS (
    SELECT main.* REPLACE (swept AS run, swept AS max_diff)
    FROM ($_main_run) main, unnest([0.02, 1, 10, 50, 200, 800, 3200]) limits(swept)
),
$_stages
SELECT max_diff, count(*) FILTER (outcome = 'nearest') AS pairs,
       coalesce(sum(abs(variance)) FILTER (outcome = 'nearest'), 0) AS total_gap,
       count(*) FILTER (outcome = 'surplus') AS surplus_deposits,
       coalesce(sum(bank_amount) FILTER (outcome = 'surplus'), 0) AS surplus_amount
FROM runs LEFT JOIN vouchers USING (run)
GROUP BY ALL
