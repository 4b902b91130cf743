SELECT unique_id, trade_date_utc, trade_date FROM {{shared/dated_trades}}
