SELECT DISTINCT unnest([branch, platform_alias]) AS name FROM branches WHERE status = '1'
