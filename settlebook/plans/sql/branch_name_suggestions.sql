-- DuckDB counts edits in bytes, so this holds for names that are ASCII but for their accents.
WITH known AS (
    SELECT name AS suggestion, lower(rtrim(strip_accents(name), ' ')) AS right_form
    FROM ($_active_names)
),
typed AS (
    SELECT DISTINCT branch AS raw_branch, lower(rtrim(strip_accents(branch), ' ')) AS typed_form
    FROM platform_orders ANTI JOIN known ON branch = suggestion
)
SELECT raw_branch, suggestion, levenshtein(typed_form, right_form)::INT AS distance
FROM typed, known
WHERE typed_form <> '' AND right_form <> '' AND distance <= 2
