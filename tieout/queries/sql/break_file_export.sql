SELECT strftime(trade_date, '%Y-%m') AS trade_month, array_to_string(
    [strftime(trade_date, '%d/%m/%Y')]
    || [CASE WHEN regexp_matches(t, '[;"\r\n]') THEN '"' || replace(t, '"', '""') || '"' ELSE coalesce(t, '') END
        FOR t IN [product, counterparty, direction, recon_status]]
    || [replace(n, '.', ',') FOR n IN [bank_quantity::VARCHAR, exchange_quantity::VARCHAR, bank_value::VARCHAR,
        exchange_value::VARCHAR, value_diff::VARCHAR]],
    ';') AS csv_line
FROM {{shared/report}} WHERE is_break
