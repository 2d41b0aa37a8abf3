WITH verdicts AS (
    FROM match_reviews
    WHERE confirmed IN (0, 1)
    QUALIFY review_id = max(review_id) OVER (PARTITION BY bank_id, branch, batch_date)
)
SELECT bank_id, v.branch, v.batch_date, review_id, d.pay_date AS posted_on, b.pay_date,
       bank_amount, expected_amount, bank_amount - expected_amount AS variance
FROM verdicts v
JOIN ($platform_deposits) d USING (bank_id)
JOIN ($expected_payouts) b ON b.branch IS NOT DISTINCT FROM v.branch AND b.batch_date = v.batch_date
WHERE confirmed = 1 AND expected_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY abs(variance), review_id) = 1
    AND row_number() OVER (PARTITION BY v.branch, v.batch_date ORDER BY abs(variance),
        review_id) = 1
