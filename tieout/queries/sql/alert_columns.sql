SELECT * RENAME (
    bank_value AS trade_total, exchange_value AS invoice_total, value_diff AS amount_diff, recon_status AS status)
FROM {{recon_report}}
