WITH kinds AS (
    SELECT *, CASE WHEN coalesce(typed, '') = '' THEN 'blank'
                   WHEN is_number THEN 'parsed'
                   WHEN regexp_full_match(typed, '\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
                       THEN 'formatted'
                   ELSE 'unparseable' END AS kind
    FROM ($_cleaned_payments)
)
SELECT source_file, kind, count(*) AS row_count, min(source_row) AS first_row,
       sum(if(kind = 'formatted', regexp_replace(typed, '[$,]', '', 'g')::DOUBLE,
           0)) AS hidden_amount
FROM kinds
GROUP BY ALL
