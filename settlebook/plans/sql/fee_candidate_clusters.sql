WITH RECURSIVE $_main_stages,
links AS (SELECT DISTINCT pay_date, bank_id, trace FROM fee_candidates WHERE trace IS NOT NULL),
rivals AS (SELECT DISTINCT a.bank_id AS here, b.bank_id AS there FROM links a JOIN links b
    USING (trace)),
reached(bank_id, here) AS (
    SELECT bank_id, bank_id FROM links
    UNION
    SELECT bank_id, there FROM reached JOIN rivals USING (here)
),
members AS (
    FROM links JOIN (SELECT bank_id, min(here) AS cluster_id FROM reached GROUP BY ALL)
    USING (bank_id)
)
SELECT DISTINCT bank_id, pay_date, cluster_id,
       count(DISTINCT bank_id) OVER (PARTITION BY cluster_id) AS deposits,
       count(DISTINCT trace) OVER (PARTITION BY cluster_id) AS traces
FROM members
