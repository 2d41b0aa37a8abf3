WITH texts AS (
    SELECT name AS lookup_text, count(*) FILTER (branch = name) AS name_rows,
           count(*) FILTER (platform_alias = name) AS alias_rows,
           count(DISTINCT branch_id) AS branch_ids
    FROM ($_active_names) JOIN branches ON name IN (branch, platform_alias) AND status = '1'
    GROUP BY ALL
)
SELECT *, greatest(name_rows, 1) * greatest(alias_rows, 1) AS copies,
       (SELECT count(*) FROM platform_orders WHERE branch = lookup_text) AS order_rows
FROM texts
WHERE copies > 1 OR branch_ids > 1
