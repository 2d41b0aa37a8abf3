SELECT raw_branch, batch_date, trace FROM ($branch_expectations)
