SELECT * EXCLUDE (is_current) FROM ($_order_versions) WHERE is_current
