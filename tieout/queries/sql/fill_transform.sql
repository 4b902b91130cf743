SELECT arrival_no, trade_number || '-' || fill_sequence AS fill_ref, trade_date_aest, trade_date_utc,
    quantity, price, fee, is_complete, total_value
FROM {{shared/checked_fills}}
