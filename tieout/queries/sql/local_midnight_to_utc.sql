SELECT arrival_no, trade_date_aest, trade_date_utc FROM {{shared/checked_fills}}
