SELECT *, if(expected_amount > 0, 'matching', 'pending') AS route
FROM ($resolved_batches)
WHERE expected_amount IS NOT NULL
