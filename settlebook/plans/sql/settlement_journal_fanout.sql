WITH runs AS (SELECT * REPLACE (true AS fanout) FROM ($_main_run)),
$_stages
$_posted_lines
