SELECT *, min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded_at,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY loaded_at DESC, payout DESC NULLS LAST, sold_at DESC NULLS LAST,
                    branch DESC NULLS LAST, platform DESC NULLS LAST) = 1 AS is_current
FROM platform_orders
