SELECT source_file, source_row, p.description, c.description AS cleaned
FROM payments p JOIN ($_cleaned_payments) c USING (source_file, source_row)
