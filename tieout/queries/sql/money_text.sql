SELECT product, counterparty, trade_date, direction, recon_status, bank_value_text, exchange_value_text, value_diff_text
FROM {{shared/rendered_report}}
