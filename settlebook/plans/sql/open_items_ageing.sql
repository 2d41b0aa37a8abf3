WITH $_main_stages,
items AS (
    SELECT 'unpaid' AS kind, segment, pay_date, expected_amount AS worth FROM unpaid
    UNION ALL
    SELECT outcome, segment, pay_date, expected_amount FROM vouchers WHERE outcome = 'pending'
    UNION ALL
    SELECT outcome, segment, pay_date, bank_amount FROM vouchers WHERE outcome = 'surplus'
),
bands(age_band, youngest, oldest) AS (
    VALUES ('not_due', -1e9, -1), ('0-7', 0, 7), ('8-30', 8, 30), ('31-60', 31, 60),
           ('over_60', 61, 1e9)
)
SELECT kind, segment, age_band, count(*) AS item_count, sum(worth) AS amount,
       min(pay_date) AS oldest_pay_date
FROM items JOIN bands ON DATE '2024-03-15' - pay_date BETWEEN youngest AND oldest
GROUP BY ALL
