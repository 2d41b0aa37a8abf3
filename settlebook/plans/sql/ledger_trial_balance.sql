WITH months AS (
    SELECT account_code, date_trunc('month', pay_date)::DATE AS month_start,
           count(*) AS line_count, sum(debit) AS debit, sum(credit) AS credit
    FROM ($settlement_journal_all_platforms)
    GROUP BY ALL
)
SELECT m.account_code, m.month_start, m.line_count,
       coalesce(sum(e.debit - e.credit) FILTER (e.month_start < m.month_start),
           0) AS opening_balance,
       m.debit, m.credit, sum(e.debit - e.credit) AS closing_balance
FROM months m JOIN months e ON e.account_code = m.account_code AND e.month_start <= m.month_start
GROUP BY ALL
