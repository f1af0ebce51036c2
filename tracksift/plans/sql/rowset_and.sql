-- Rows with status 'shipped' and channel 'ch-00', as 64-bit words.
WITH r AS (SELECT row_id FROM ledger_rows WHERE status = 'shipped' AND channel = 'ch-00')
SELECT row_id // 64 AS word_id,
       bit_or(CASE WHEN row_id % 64 = 63 THEN CAST(-9223372036854775807 - 1 AS BIGINT)
                   ELSE CAST(1 AS BIGINT) << CAST(row_id % 64 AS INTEGER) END) AS bits
FROM r GROUP BY 1
