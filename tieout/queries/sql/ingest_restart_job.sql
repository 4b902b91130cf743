WITH stored AS (
    FROM clearing_trades
), applied AS (
    SELECT *, CASE WHEN received_at < TIMESTAMP '2025-06-01' THEN 1 ELSE 2 END AS run, [run, arrival_no] AS turn
    FROM {{shared/valid_fills}}
), tallies AS (
    SELECT trade_number, fill_sequence, count(*) AS n, max(run) AS last_run FROM applied GROUP BY ALL
)
SELECT l.*, coalesce(n, 0) AS rows_applied, last_run
FROM {{shared/upserted}} l LEFT JOIN tallies USING (trade_number, fill_sequence)
