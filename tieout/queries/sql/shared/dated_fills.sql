SELECT *, trade_date_aest AS trade_date FROM clearing_trades
