WITH $_main_stages
SELECT pay_date, 'bank' AS side, count(*) AS open_items FROM deposits_after_fee GROUP BY ALL
UNION ALL
SELECT pay_date, 'expected', count(*) FROM owed_after_fee GROUP BY ALL
