-- Status values numbered by first appearance.
WITH f AS (SELECT status AS value, min(row_id) AS first_row_id FROM ledger_rows GROUP BY 1)
SELECT value, CAST(row_number() OVER (ORDER BY first_row_id) - 1 AS INTEGER) AS position, first_row_id FROM f
