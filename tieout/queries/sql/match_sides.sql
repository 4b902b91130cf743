SELECT product, counterparty, trade_date, direction, bank_qty AS bank_quantity, exch_qty AS exchange_quantity,
    bank_value, exch_value AS exchange_value,
    coalesce(bank_record_count, 0) AS bank_records, coalesce(exch_record_count, 0) AS exchange_records
FROM {{bank_totals}} FULL JOIN {{exchange_totals}} USING (product, counterparty, trade_date, direction)
