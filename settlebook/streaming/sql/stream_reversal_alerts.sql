SELECT d.bank_id AS deposit_id, r.bank_id AS reversal_id, transfer_ref,
       d.posted_on AS deposited_on, r.posted_on AS reversed_on, d.total
FROM bank_movements d JOIN bank_movements r USING (transfer_ref)
WHERE d.total > 0 AND r.total = -d.total AND r.posted_on - d.posted_on BETWEEN 0 AND 7
