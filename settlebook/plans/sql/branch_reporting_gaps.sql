WITH days AS (
    SELECT DISTINCT branch, sold_at::DATE AS next_sale
    FROM platform_orders
    WHERE platform = 'ZARPIX' AND branch IS NOT NULL
      AND sold_at::DATE BETWEEN (SELECT min(cal_date) FROM treasury_calendar)
                            AND (SELECT max(cal_date) FROM treasury_calendar)
)
SELECT branch, last_sale, next_sale, count(DISTINCT cal_date) AS business_days
FROM (SELECT *, lag(next_sale) OVER (PARTITION BY branch ORDER BY next_sale) AS last_sale FROM days)
JOIN treasury_calendar ON is_business = 1 AND cal_date > last_sale AND cal_date < next_sale
GROUP BY ALL
HAVING business_days >= 3
