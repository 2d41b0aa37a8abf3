WITH $_main_stages,
judged AS (
    SELECT outcome,
           (SELECT arg_max(confirmed, review_id)
            FROM match_reviews r
            JOIN expectations e ON e.raw_branch = r.branch AND e.batch_date = r.batch_date
            WHERE r.bank_id = p.bank_id AND e.trace = p.trace AND confirmed IN (0, 1)) AS verdict
    FROM pairs p
)
SELECT outcome, count(*) AS pairs, count(*) FILTER (verdict = 1) AS confirmed,
       count(*) FILTER (verdict = 0) AS rejected, avg(verdict) AS agreement
FROM judged
GROUP BY ALL
