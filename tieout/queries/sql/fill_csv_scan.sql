SELECT file_id, record_no, is_corrupt, trade_date_aest, trade_number, fill_sequence, product, market, direction,
    quantity_read AS quantity, price_read AS price, counterparty, fee_read AS fee
FROM {{shared/checked_records}}
