WITH centred AS (
    SELECT *, isodow(batch_date) = 5 AS friday,
           quantile_disc(expected_amount, 0.5) OVER peers AS typical_amount,
           count(*) OVER peers AS n
    FROM ($expected_payouts)
    WHERE branch IS NOT NULL AND expected_amount IS NOT NULL
    WINDOW peers AS (PARTITION BY branch, isodow(batch_date) = 5)
),
scaled AS (
    SELECT *, quantile_disc(abs(expected_amount - typical_amount), 0.5)
                  OVER (PARTITION BY branch, friday) AS spread
    FROM centred
)
SELECT branch, batch_date, expected_amount, typical_amount, spread,
       (expected_amount - typical_amount)::DOUBLE / spread::DOUBLE AS score
FROM scaled
WHERE n >= 8 AND spread > 0 AND abs(expected_amount - typical_amount) > 5 * spread
