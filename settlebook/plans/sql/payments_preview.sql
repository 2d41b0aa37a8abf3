SELECT source_file,
       (row_number() OVER (PARTITION BY source_file ORDER BY source_row))::INT AS place,
       source_row, id, description, amount
FROM payments
QUALIFY place <= 5
