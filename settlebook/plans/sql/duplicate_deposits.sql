WITH repeated AS (
    SELECT transfer_ref, posted_on, total, count(*) AS postings,
           min(bank_id) AS first_bank_id, max(bank_id) AS last_bank_id
    FROM bank_movements
    WHERE transfer_ref IS NOT NULL AND posted_on IS NOT NULL AND total > 0
    GROUP BY ALL
    HAVING postings > 1
),
reversed AS (
    SELECT *, (SELECT count(*) FROM bank_movements m
               WHERE m.transfer_ref = r.transfer_ref AND m.total = -r.total
                 AND m.posted_on - r.posted_on BETWEEN 0 AND 7) AS reversals
    FROM repeated r
)
SELECT *, total * greatest(postings - 1 - reversals, 0) AS excess FROM reversed
