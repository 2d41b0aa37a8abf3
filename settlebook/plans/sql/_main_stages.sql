runs AS ($_main_run),
$_stages
