WITH $_main_stages,
claims AS (
    SELECT pay_date, segment, branch, -variance AS short, 0 AS missing
    FROM vouchers WHERE status = 'difference' AND variance < 0
    UNION ALL
    SELECT pay_date, segment, branch, 0, expected_amount FROM unpaid
),
totals AS (
    SELECT date_trunc('month', pay_date)::DATE AS month_start, segment, branch,
           sum(short) AS short_paid, sum(missing) AS unpaid, sum(short + missing) AS claim
    FROM claims WHERE branch IS NOT NULL GROUP BY ALL
)
SELECT month_start, segment,
       (row_number() OVER (PARTITION BY month_start, segment ORDER BY claim DESC,
           branch))::INT AS place,
       branch, short_paid, unpaid, claim
FROM totals
QUALIFY place <= 10
