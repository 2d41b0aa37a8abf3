SELECT source_file, source_row, id,
       lower(regexp_replace(p.description, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z',
           '', 'g'))
           AS description,
       regexp_replace(p.amount, '^[[:space:]]+|[[:space:]]+\z', '', 'g') AS typed,
       regexp_full_match(typed,
           '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)') AS is_number,
       if(is_number, typed::DOUBLE, 0) AS amount
FROM payments p
