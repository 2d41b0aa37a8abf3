SELECT *, amount + tax AS gross
FROM (SELECT category, count(*) AS report_rows, count(DISTINCT id) AS ids,
             count(*) FILTER (r.amount = 0) AS zero_rows,
             count(*) FILTER (isinf(r.amount)) AS infinite_rows,
             sum(if(isinf(r.amount), 0, r.amount)) AS amount, sum(if(isinf(r.tax), 0, r.tax)) AS tax
      FROM ($payments_report) r
      GROUP BY ALL)
