WITH checks AS (
    SELECT 'platform_orders' AS table_name, MAP {
        'null_sold_at': sold_at IS NULL, 'null_branch': branch IS NULL,
        'null_payout': payout IS NULL, 'null_platform': platform IS NULL,
        'repeated_order': count(*) OVER (PARTITION BY order_id) > 1,
        'outside_calendar': sold_at IS NOT NULL
            AND sold_at::DATE NOT IN (SELECT cal_date FROM treasury_calendar)} AS rules
    FROM platform_orders
    UNION ALL
    SELECT 'bank_movements', MAP {
        'null_posted_on': posted_on IS NULL, 'null_total': total IS NULL,
        'null_platform': platform IS NULL, 'zero_total': total = 0,
        'closed_day': posted_on IS NOT NULL
            AND posted_on NOT IN (SELECT cal_date FROM treasury_calendar WHERE is_business = 1)}
    FROM bank_movements
    UNION ALL
    SELECT 'branches', MAP {'null_branch_id': branch_id IS NULL, 'null_branch': branch IS NULL}
    FROM branches
    UNION ALL
    SELECT 'treasury_calendar', MAP {
        'null_is_business': is_business IS NULL,
        'repeated_date': count(*) OVER (PARTITION BY cal_date) > 1}
    FROM treasury_calendar
    UNION ALL
    SELECT 'ledger_accounts', MAP {
        'null_account_key': account_key IS NULL,
        'repeated_active_key': active = 1
            AND count(account_key) OVER (PARTITION BY active, upper(trim(account_key, ' '))) > 1}
    FROM ledger_accounts
)
SELECT table_name, entry.key AS rule, count(*) AS table_rows,
       count(*) FILTER (entry.value) AS bad_rows
FROM (SELECT table_name, unnest(map_entries(rules)) AS entry FROM checks)
GROUP BY ALL
