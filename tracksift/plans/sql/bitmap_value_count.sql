-- Row count per asked status value, 0 when absent.
WITH asked(v) AS (VALUES ('shipped'), ('open'), (' open'), (NULL), ('unknown'))
SELECT v AS value, CAST((SELECT count(*) FROM ledger_rows WHERE status IS NOT DISTINCT FROM v) AS BIGINT) AS n FROM asked
