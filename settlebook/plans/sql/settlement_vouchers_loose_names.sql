WITH runs AS (SELECT * REPLACE (true AS loose) FROM ($_main_run)),
$_stages
SELECT * EXCLUDE (run) FROM vouchers
