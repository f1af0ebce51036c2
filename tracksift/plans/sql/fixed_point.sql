-- Amount cells in exact cents, truncated toward zero.
SELECT row_id, CAST(trunc(TRY_CAST(trim(amount) AS DECIMAL(38,18)) * 100) AS BIGINT) AS scaled FROM ledger_rows
