SELECT date_trunc('week', pay_date)::DATE AS week_start, count(*) AS deposits,
       count(*) FILTER (outcome = 'exact') AS exact_matches,
       count(*) FILTER (outcome = 'fee') AS fee_matches,
       count(*) FILTER (outcome = 'nearest') AS nearest_matches,
       count(*) FILTER (outcome = 'surplus') AS surplus,
       count(*) FILTER (mapping = 'unmapped') AS unmapped,
       avg((status IN ('ok', 'ok_fee'))::INT) AS cleared_share,
       sum(if(status IN ('difference', 'surplus'), abs(variance), 0)) AS unexplained_amount
FROM ($settlement_vouchers)
WHERE outcome <> 'pending'
GROUP BY ALL
