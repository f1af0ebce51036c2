-- Rows whose status equals one of the asked values (NULL matches NULL).
SELECT status AS value, row_id FROM ledger_rows
WHERE status IN ('shipped', 'Shipped', 'unknown') OR status IS NULL
