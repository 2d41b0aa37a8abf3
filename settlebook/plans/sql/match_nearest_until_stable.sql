-- Each step takes the first of a day's candidates whose deposit and trace are still free.
WITH RECURSIVE $_main_stages,
ranked AS (
    SELECT *, coalesce(trace, '') AS owner,
           row_number() OVER (PARTITION BY pay_date ORDER BY $_choice_order) AS k
    FROM nearest_candidates
),
walk(pay_date, k, used_ids, used_owners) AS (
    SELECT pay_date, k, [bank_id], [owner] FROM ranked WHERE k = 1
    UNION ALL
    SELECT pay_date, min(r.k), list_append(any_value(used_ids), arg_min(bank_id, r.k)),
           list_append(any_value(used_owners), arg_min(owner, r.k))
    FROM walk JOIN ranked r USING (pay_date)
    WHERE r.k > walk.k AND bank_id NOT IN used_ids AND owner NOT IN used_owners
    GROUP BY pay_date
)
SELECT $_pair_columns FROM ranked SEMI JOIN walk USING (pay_date, k)
