SELECT p.*, category FROM payments p LEFT JOIN payment_catalog c ON p.id IS NOT DISTINCT FROM c.id
