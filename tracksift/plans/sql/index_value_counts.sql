-- Row count of every channel and status value.
SELECT 'channel' AS "column", channel AS value, CAST(count(*) AS BIGINT) AS n FROM ledger_rows GROUP BY channel
UNION ALL
SELECT 'status' AS "column", status AS value, CAST(count(*) AS BIGINT) AS n FROM ledger_rows GROUP BY status
