SELECT DISTINCT pay_date, trace FROM ($matched_pairs) WHERE outcome IN ('exact', 'fee')
