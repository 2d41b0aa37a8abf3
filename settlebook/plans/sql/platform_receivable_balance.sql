WITH days AS (
    SELECT r.platform, day::DATE AS balance_date,
           (SELECT round(coalesce(sum(payout), 0), 2) FROM platform_orders o
            WHERE o.platform = r.platform AND sold_at::DATE = day::DATE) AS earned,
           (SELECT round(coalesce(sum(total), 0), 2) FROM bank_movements m
            WHERE m.platform = r.platform AND posted_on = day::DATE) AS received
    FROM ($_platform_runs) r, range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) spine(day)
)
SELECT *, sum(earned - received) OVER (PARTITION BY platform ORDER BY balance_date) AS balance
FROM days
