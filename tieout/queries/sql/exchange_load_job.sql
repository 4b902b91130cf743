FROM exchange_trades
UNION ALL BY NAME
SELECT * EXCLUDE (message_no) FROM {{stream_exchange_load}}
