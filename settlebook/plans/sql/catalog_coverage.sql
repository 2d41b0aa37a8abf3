WITH used AS (SELECT id, count(*) AS n FROM payments GROUP BY ALL),
listed AS (SELECT id, count(*) AS n, list(DISTINCT category) AS kinds
    FROM payment_catalog GROUP BY ALL)
SELECT coalesce(used.id, listed.id) AS id,
       CASE WHEN listed.n IS NULL THEN 'missing'
            WHEN used.n IS NULL THEN 'unused'
            WHEN len(kinds) > 1 THEN 'conflicting'
            WHEN listed.n > 1 THEN 'repeated'
            WHEN kinds[1] IS NULL THEN 'no_category' END AS issue,
       coalesce(used.n, 0) AS payment_rows, coalesce(listed.n, 0) AS catalog_rows,
       coalesce(len(kinds), 0) AS categories,
       coalesce(used.n * (listed.n - 1), 0) AS extra_report_rows
FROM used FULL JOIN listed ON used.id IS NOT DISTINCT FROM listed.id
WHERE issue IS NOT NULL
