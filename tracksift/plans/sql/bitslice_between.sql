-- Present rows with 100.00 <= amount <= 1000.00.
WITH c AS (SELECT row_id, CAST(trunc(TRY_CAST(trim(amount) AS DECIMAL(38,18)) * 100) AS BIGINT) AS scaled FROM ledger_rows),
p AS (SELECT * FROM c WHERE scaled IS NOT NULL),
m AS (SELECT min(scaled) AS offset,
             (SELECT min(i) FROM range(1, 63) t(i) WHERE ((SELECT max(scaled) - min(scaled) FROM p) >> i) = 0) AS n_bits
      FROM p),
r AS (SELECT row_id FROM p WHERE scaled BETWEEN 10000 AND 100000)
SELECT row_id // 64 AS word_id,
       bit_or(CASE WHEN row_id % 64 = 63 THEN CAST(-9223372036854775807 - 1 AS BIGINT)
                   ELSE CAST(1 AS BIGINT) << CAST(row_id % 64 AS INTEGER) END) AS bits
FROM r GROUP BY 1
