$settlement_vouchers
