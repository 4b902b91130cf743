SELECT 'written' AS moment, count(*) AS ledger_rows, sum(total_value)::DECIMAL(25,4) AS total_value FROM clearing_trades
UNION ALL
SELECT 'committed', count(*), sum(total_value)::DECIMAL(25,4) FROM {{ledger_upsert}}
