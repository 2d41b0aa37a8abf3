-- Every stage of each reconciliation in the table `runs`.
deposits AS (
    SELECT run, runs.platform, bank_id, posted_on AS pay_date, transfer_ref,
           round(total, 2)::DECIMAL(18, 2) AS bank_amount
    FROM runs, bank_movements m
    WHERE total <> 0 AND posted_on >= cutoff AND loaded_at < loaded_before
      AND runs.platform = if(loose, upper(rtrim(strip_accents(m.platform), ' ')), m.platform)
),
sales AS (
    SELECT run, runs.platform, fanout, order_id, payout, loaded_at, sold_at::DATE AS sale_date,
           if(loose, lower(rtrim(strip_accents(o.branch), ' ')), o.branch) AS branch,
           sale_date - [0, 0, 0, 0, 0, 1, 2][isodow(sale_date)] AS batch_date,
           sale_date + [1, 1, 1, 1, 3, 2, 1][isodow(sale_date)] AS due_date
    FROM runs, platform_orders o
    WHERE sold_at >= cutoff - 30 AND loaded_at < loaded_before
      AND runs.platform = if(loose, upper(rtrim(strip_accents(o.platform), ' ')), o.platform)
),
schedule AS (
    SELECT due_date, min(cal_date) AS pay_date, count(*) AS days_left
    FROM (SELECT DISTINCT due_date FROM sales), treasury_calendar
    WHERE is_business = 1 AND cal_date >= due_date
    GROUP BY ALL
),
batches AS (
    SELECT run, platform, branch, batch_date, pay_date, days_left,
           count(*) AS order_rows, sum(payout) AS unrounded,
           round(sum(payout::DECIMAL(28, 4) * if(fanout, days_left, 1)::INT), 2)::DECIMAL(18, 2)
               AS expected_amount
    FROM sales JOIN schedule USING (due_date)
    GROUP BY ALL
),
master AS (
    SELECT run, branch_id, segment,
           if(loose, lower(rtrim(strip_accents(branch), ' ')), branch) AS name,
           if(loose, lower(rtrim(strip_accents(platform_alias), ' ')), platform_alias) AS alias
    FROM runs, branches
    WHERE status = '1'
),
resolved AS (
    SELECT b.run, platform, b.branch AS raw_branch, batch_date, pay_date, expected_amount,
           coalesce(named.name, aliased.name, b.branch) AS branch,
           coalesce(named.branch_id, aliased.branch_id) AS branch_id,
           coalesce(named.segment, aliased.segment) AS segment
    FROM batches b
    LEFT JOIN master named ON named.run = b.run AND named.name = b.branch
    LEFT JOIN master aliased ON aliased.run = b.run AND aliased.alias = b.branch
),
expectations AS (
    SELECT *, if(branch_id IS NULL, 'unmapped', 'mapped') AS mapping,
           platform || '|' || pay_date || '|' || branch || '|' || batch_date AS trace
    FROM resolved
),
owed AS (FROM expectations WHERE expected_amount > 0),
exact_pairs AS (
    SELECT e.* EXCLUDE (k), bank_id, bank_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY run, pay_date, bank_amount ORDER BY bank_id) k
          FROM deposits) d
    JOIN (SELECT *, row_number() OVER (
                        PARTITION BY run, pay_date, expected_amount
                        ORDER BY trace NULLS FIRST, branch_id NULLS FIRST, segment NULLS FIRST) k
          FROM owed) e USING (run, pay_date, k)
    WHERE bank_amount = expected_amount
),
deposits_after_exact AS (FROM deposits ANTI JOIN exact_pairs USING (run, bank_id)),
owed_after_exact AS (FROM owed ANTI JOIN exact_pairs USING (run, trace)),
fee_candidates AS (
    SELECT DISTINCT e.* EXCLUDE (raw_branch), bank_id, bank_amount,
           abs(bank_amount - expected_amount) AS gap, abs(gap - 13.92) AS miss
    FROM deposits_after_exact JOIN owed_after_exact e USING (run, pay_date)
    WHERE gap BETWEEN 13.17 AND 14.67
),
fee_pairs AS (FROM fee_candidates $_first_for_both),
deposits_after_fee AS (FROM deposits_after_exact ANTI JOIN fee_pairs USING (run, bank_id)),
owed_after_fee AS (FROM owed_after_exact ANTI JOIN fee_pairs USING (run, trace)),
nearest_candidates AS (
    SELECT DISTINCT e.* EXCLUDE (raw_branch), bank_id, bank_amount,
           abs(bank_amount - expected_amount) AS gap, gap AS miss
    FROM deposits_after_fee JOIN owed_after_fee e USING (run, pay_date) JOIN runs USING (run)
    WHERE gap <= max_diff
),
nearest_pairs AS (FROM nearest_candidates $_first_for_both),
pairs AS (
    SELECT *, 'exact' AS outcome FROM exact_pairs
    UNION ALL BY NAME SELECT *, 'fee' AS outcome FROM fee_pairs
    UNION ALL BY NAME SELECT *, 'nearest' AS outcome FROM nearest_pairs
),
unpaid AS (
    SELECT owed.* FROM owed JOIN runs USING (run) ANTI JOIN pairs USING (run, trace)
    WHERE pay_date >= cutoff
),
outcomes AS (
    FROM pairs
    UNION ALL BY NAME
    SELECT *, 'not_applicable' AS mapping, 'surplus' AS outcome
    FROM deposits ANTI JOIN pairs USING (run, bank_id)
    UNION ALL BY NAME
    SELECT run, platform, pay_date, branch, branch_id, segment, mapping, trace,
           'pending' AS outcome, 0.00 AS bank_amount,
           sum(expected_amount)::DECIMAL(18, 2) AS expected_amount
    FROM expectations WHERE expected_amount <= 0 GROUP BY ALL
),
vouchers AS (
    SELECT run, pay_date, platform, branch, branch_id, segment, mapping, trace,
           bank_id::VARCHAR AS bank_ref, outcome, bank_amount, expected_amount,
           bank_amount - coalesce(expected_amount, 0) AS variance,
           CASE WHEN outcome IN ('pending', 'surplus') THEN outcome
                WHEN abs(variance) BETWEEN 13.17 AND 14.67 THEN 'ok_fee'
                WHEN abs(variance) < 0.02 THEN 'ok'
                ELSE 'difference' END AS status
    FROM outcomes
)
