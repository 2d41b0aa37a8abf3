open_payouts AS (
    SELECT DISTINCT trace, branch, batch_date, pay_date, expected_amount AS amount
    FROM owed_after_exact
    WHERE trace IS NOT NULL
)
