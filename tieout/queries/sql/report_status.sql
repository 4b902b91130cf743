SELECT product, counterparty, trade_date, direction, bank_records, exchange_records, quantity_diff, value_diff,
    recon_status
FROM {{shared/report}}
