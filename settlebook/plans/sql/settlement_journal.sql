WITH $_main_stages
$_posted_lines
