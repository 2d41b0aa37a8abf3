WITH RECURSIVE mentions AS (
    FROM (SELECT entry, branch_id, unnest([branch, platform_alias]) AS name
          FROM (SELECT *, row_number() OVER (ORDER BY branch, platform_alias, branch_id) AS entry
                FROM branches))
    WHERE name <> ''
),
links AS (
    SELECT DISTINCT a.name AS here, b.name AS there
    FROM mentions a JOIN mentions b ON a.entry = b.entry OR a.branch_id = b.branch_id
),
reached(name, here) AS (
    SELECT name, name FROM mentions
    UNION
    SELECT name, there FROM reached JOIN links USING (here)
)
SELECT name, min(here) AS group_name, count(*) AS group_size,
       coalesce(sum(n), 0)::BIGINT AS group_order_rows
FROM reached LEFT JOIN (SELECT branch AS here, count(*) AS n FROM platform_orders GROUP BY ALL)
USING (here)
GROUP BY ALL
