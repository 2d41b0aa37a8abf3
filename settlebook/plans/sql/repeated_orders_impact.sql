WITH $_main_stages
SELECT b.branch, batch_date, pay_date, expected_amount,
       count(*) FILTER (NOT is_current) AS superseded_rows,
       round(coalesce(sum(payout) FILTER (is_current), 0), 2) AS corrected_amount,
       coalesce(expected_amount, 0) - corrected_amount AS overstatement
FROM batches b
JOIN ($_order_versions) o
  ON o.platform = b.platform AND o.branch IS NOT DISTINCT FROM b.branch
 AND sold_at::DATE - [0, 0, 0, 0, 0, 1, 2][isodow(sold_at)] = batch_date
WHERE sold_at >= DATE '2023-12-02'
GROUP BY b.branch, batch_date, pay_date, expected_amount
HAVING superseded_rows > 0
