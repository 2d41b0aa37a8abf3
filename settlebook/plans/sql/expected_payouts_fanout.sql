WITH runs AS (SELECT * REPLACE (true AS fanout) FROM ($_main_run)),
$_stages
SELECT branch, batch_date, pay_date, days_left, expected_amount,
       expected_amount - round(unrounded, 2) AS overstatement
FROM batches
