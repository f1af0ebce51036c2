-- Rows whose channel lies between two values in string order.
SELECT row_id FROM ledger_rows WHERE channel BETWEEN 'ch-05' AND 'ch-12'
