WITH $_main_stages
$_vouchers_with_totals
