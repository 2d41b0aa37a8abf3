SELECT DISTINCT order_id, sold_at, branch, payout, platform
FROM platform_orders
WHERE sold_at IS NOT NULL AND payout IS NOT NULL AND platform IS NOT NULL
