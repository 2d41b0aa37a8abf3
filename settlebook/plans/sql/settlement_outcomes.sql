FROM ($unclassified_vouchers) WHERE outcome <> 'pending'
UNION ALL
FROM ($pending_outcomes)
