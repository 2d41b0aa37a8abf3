-- The parameters of one reconciliation. Variants replace some of them or list several runs.
SELECT 'main' AS run, 'ZARPIX' AS platform, DATE '2024-01-01' AS cutoff,
       TIMESTAMP 'infinity' AS loaded_before, 800.00 AS max_diff, false AS fanout, false AS loose
