SELECT source_file, source_row, p.amount, c.amount AS parsed
FROM payments p JOIN ($_cleaned_payments) c USING (source_file, source_row)
