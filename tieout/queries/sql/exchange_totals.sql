SELECT product, counterparty, trade_date, direction,
    exchange_quantity AS exch_qty, exchange_value AS exch_value, exchange_records AS exch_record_count, exch_refs
FROM {{shared/report}} WHERE exchange_records > 0
