-- Count, total, smallest, middle and largest amount in cents per channel.
WITH c AS (SELECT channel, CAST(trunc(TRY_CAST(trim(amount) AS DECIMAL(30, 8)) * 100) AS BIGINT) AS cents FROM ledger_rows)
SELECT channel, count(*) AS n_rows, count(cents) AS n, CAST(coalesce(sum(cents), 0) AS DECIMAL(38, 0)) AS total,
       min(cents) AS min_cents, quantile_disc(cents, 0.5) AS median_cents, max(cents) AS max_cents
FROM c GROUP BY channel
