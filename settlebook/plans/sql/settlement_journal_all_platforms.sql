WITH runs AS ($_platform_runs),
$_stages
$_posted_lines
