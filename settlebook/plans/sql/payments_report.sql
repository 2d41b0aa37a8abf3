SELECT source_file, source_row, p.id, description, amount, category, amount * 0.16::DOUBLE AS tax
FROM ($_cleaned_payments) p LEFT JOIN payment_catalog c ON p.id IS NOT DISTINCT FROM c.id
