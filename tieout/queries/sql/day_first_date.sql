SELECT arrival_no, trade_date_aest FROM {{shared/checked_fills}}
