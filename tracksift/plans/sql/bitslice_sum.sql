-- Count and exact total of present amounts, in cents.
WITH c AS (SELECT row_id, CAST(trunc(TRY_CAST(trim(amount) AS DECIMAL(38,18)) * 100) AS BIGINT) AS scaled FROM ledger_rows),
p AS (SELECT * FROM c WHERE scaled IS NOT NULL),
m AS (SELECT min(scaled) AS offset,
             (SELECT min(i) FROM range(1, 63) t(i) WHERE ((SELECT max(scaled) - min(scaled) FROM p) >> i) = 0) AS n_bits
      FROM p)
SELECT CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(scaled), 0) AS DECIMAL(38,0)) AS total FROM p
