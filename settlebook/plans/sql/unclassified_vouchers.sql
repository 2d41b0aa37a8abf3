SELECT * EXCLUDE (variance, status) FROM ($settlement_vouchers)
