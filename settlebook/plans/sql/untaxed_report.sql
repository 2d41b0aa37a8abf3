SELECT * EXCLUDE (tax) FROM ($payments_report)
