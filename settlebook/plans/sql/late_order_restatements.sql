WITH $_main_stages,
late AS (
    SELECT branch, batch_date, loaded_at::DATE AS load_date, pay_date, count(*) AS late_rows
    FROM sales JOIN schedule USING (due_date)
    WHERE loaded_at::DATE > pay_date
    GROUP BY ALL
)
SELECT late.*,
       round(coalesce(sum(payout) FILTER (loaded_at::DATE < load_date), 0), 2) AS amount_before,
       round(coalesce(sum(payout) FILTER (loaded_at::DATE <= load_date), 0), 2) AS amount_after
FROM late
JOIN sales ON sales.branch IS NOT DISTINCT FROM late.branch AND sales.batch_date = late.batch_date
GROUP BY ALL
