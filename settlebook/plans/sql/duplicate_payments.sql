SELECT source_file, source_row, id, description, amount,
       first(source_file) OVER same AS original_file, first(source_row) OVER same AS original_row
FROM ($_cleaned_payments)
WHERE id IS NOT NULL AND description <> '' AND amount <> 0 AND isfinite(amount)
WINDOW same AS (PARTITION BY id, description, amount ORDER BY source_file, source_row)
QUALIFY row_number() OVER same > 1
