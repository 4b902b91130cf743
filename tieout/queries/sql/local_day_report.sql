WITH fills AS {{shared/dated_fills}}, trades AS (
    SELECT *, timezone('Australia/Sydney', timezone('UTC', trade_date_utc))::DATE AS trade_date FROM exchange_trades
)
SELECT * EXCLUDE (bank_records, exchange_records, is_break, is_critical) FROM {{shared/compared}}
