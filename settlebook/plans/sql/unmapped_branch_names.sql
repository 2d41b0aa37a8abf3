WITH sold AS (
    SELECT branch AS raw_branch, count(*) AS order_rows,
           round(coalesce(sum(payout), 0), 2) AS payout,
           min(sold_at)::DATE AS first_sale, max(sold_at)::DATE AS last_sale
    FROM platform_orders GROUP BY ALL
)
SELECT raw_branch,
       CASE WHEN raw_branch IS NULL THEN 'missing'
            WHEN bool_or(status = '1') THEN 'no_id'
            WHEN count(coalesce(branch, platform_alias)) > 0 THEN 'inactive'
            ELSE 'unknown' END AS reason,
       order_rows, payout, first_sale, last_sale
FROM sold LEFT JOIN branches ON raw_branch IN (branch, platform_alias)
GROUP BY raw_branch, order_rows, payout, first_sale, last_sale
HAVING count(branch_id) FILTER (status = '1') = 0
