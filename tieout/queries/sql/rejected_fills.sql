SELECT arrival_no, batch_id, sent.trade_number, sent.fill_sequence, reasons
FROM {{shared/checked_fills}}
WHERE reasons IS NOT NULL
