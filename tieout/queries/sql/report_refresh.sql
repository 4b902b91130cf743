SELECT n.product, n.counterparty, n.trade_date, n.direction, o.recon_status AS old_status, n.recon_status AS new_status,
    o.quantity_diff AS old_quantity_diff, n.quantity_diff AS new_quantity_diff,
    o.value_diff AS old_value_diff, n.value_diff AS new_value_diff,
    CASE WHEN o.is_critical AND n.is_critical THEN 'STILL OPEN' WHEN n.is_critical THEN 'RAISED'
        WHEN o.is_critical THEN 'CLEARED' END AS alert_change
FROM {{shared/loaded_report}} n LEFT JOIN {{shared/report}} o
    ON o.product = n.product AND o.trade_date = n.trade_date AND o.direction = n.direction
    AND coalesce('named ' || o.counterparty, o.recon_status) = coalesce('named ' || n.counterparty, n.recon_status)
WHERE (o.recon_status, o.bank_quantity, o.exchange_quantity, o.bank_value, o.exchange_value)
    IS DISTINCT FROM (n.recon_status, n.bank_quantity, n.exchange_quantity, n.bank_value, n.exchange_value)
