WITH latest AS ($orders_upsert_latest), platform_orders AS (FROM latest)
FROM ($settlement_vouchers)
