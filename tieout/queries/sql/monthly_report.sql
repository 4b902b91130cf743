WITH fills AS (SELECT *, date_trunc('month', trade_date_aest)::DATE AS trade_date FROM clearing_trades),
trades AS (SELECT *, date_trunc('month', trade_date_utc)::DATE AS trade_date FROM exchange_trades),
days AS {{shared/report}}
SELECT * EXCLUDE (bank_refs, exch_refs, bank_records, exchange_records, is_break, is_critical)
    RENAME (trade_date AS trade_month), (
    SELECT count(*) FROM days d
    WHERE d.is_break AND d.product = m.product AND d.counterparty IS NOT DISTINCT FROM m.counterparty
        AND d.direction = m.direction AND date_trunc('month', d.trade_date)::DATE = m.trade_date
        AND (m.counterparty IS NOT NULL OR d.recon_status = m.recon_status)
) AS daily_breaks
FROM {{shared/compared}} m
