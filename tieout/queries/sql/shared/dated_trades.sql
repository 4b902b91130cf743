SELECT *, trade_date_utc::DATE AS trade_date FROM exchange_trades
