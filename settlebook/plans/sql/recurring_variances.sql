WITH runs AS ($_platform_runs),
$_stages,
recurring AS (
    SELECT platform, variance, count(*) AS vouchers, count(DISTINCT branch) AS branches,
           count(DISTINCT pay_date) AS pay_dates
    FROM vouchers
    WHERE outcome IN ('fee', 'nearest') AND abs(variance) >= 1
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT platform,
       (row_number() OVER (PARTITION BY platform ORDER BY vouchers DESC, variance))::INT AS place,
       variance, vouchers, branches, pay_dates
FROM recurring
QUALIFY place <= 10
