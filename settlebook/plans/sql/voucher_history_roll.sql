WITH runs AS (
    SELECT main.* REPLACE (as_of AS run, (as_of - INTERVAL 2 MONTH)::DATE AS cutoff,
                           as_of::TIMESTAMP AS loaded_before)
    FROM ($_main_run) main, unnest(['2024-02-01', '2024-03-01', '2024-04-01']::DATE[]) days(as_of)
),
$_stages
SELECT * EXCLUDE (run), run AS as_of
FROM vouchers
WHERE run = (SELECT max(run) FROM runs WHERE cutoff <= pay_date)
