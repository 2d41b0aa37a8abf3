SELECT DISTINCT pay_date, trace FROM ($match_exact)
