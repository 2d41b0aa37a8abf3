WITH runs AS ($_platform_runs),
$_stages,
posted AS (
    SELECT platform, pay_date, sum(debit) AS debits, sum(credit) AS credits,
           count(*) FILTER (line_type = 'bank_debit') AS debit_count,
           count(*) FILTER (line_type = 'platform_credit') AS credit_count
    FROM ($_posted_lines) GROUP BY ALL
),
banked AS (SELECT platform, pay_date, sum(bank_amount) AS received FROM deposits GROUP BY ALL)
SELECT platform, pay_date, coalesce(received, 0) AS bank_total,
       coalesce(debits, 0) AS debit, coalesce(credits, 0) AS credit,
       coalesce(debit_count, 0) AS debit_lines, coalesce(credit_count, 0) AS credit_lines,
       debit = credit AS balanced, balanced AND debit = bank_total AS agrees_with_bank
FROM posted FULL JOIN banked USING (platform, pay_date)
