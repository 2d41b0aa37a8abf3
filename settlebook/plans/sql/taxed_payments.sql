SELECT source_file, source_row, amount, amount * 0.16::DOUBLE AS tax FROM ($_cleaned_payments)
