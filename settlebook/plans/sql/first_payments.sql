FROM payments ORDER BY source_file, source_row LIMIT 5
