SELECT depth, if(depth >= 1, date_trunc('month', pay_date)::DATE, NULL) AS month_start,
       if(depth >= 2, v.segment, NULL) AS segment, if(depth >= 3, v.branch, NULL) AS branch,
       count(*) AS vouchers, sum(v.bank_amount) AS bank_amount,
       coalesce(sum(v.expected_amount), 0) AS expected_amount, sum(v.variance) AS variance,
       sum(greatest(-v.variance, 0)) AS shortfall, sum(greatest(v.variance, 0)) AS excess
FROM ($settlement_vouchers) v, unnest([0, 1, 2, 3]) depths(depth)
GROUP BY 1, 2, 3, 4
