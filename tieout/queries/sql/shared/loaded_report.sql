-- The report after both feeds.
WITH fills AS (SELECT *, trade_date_aest AS trade_date FROM {{ledger_upsert}}),
trades AS (SELECT *, trade_date_utc::DATE AS trade_date FROM {{exchange_load_job}})
FROM {{shared/compared}}
