SELECT side, source_id, fill_sequence, product, counterparty, trade_date, direction, recon_status, value_diff,
    quantity, price, amount
FROM {{shared/reported_entries}} WHERE is_break
