SELECT product, counterparty, trade_date, direction, price,
    coalesce(sum(quantity) FILTER (side = 'BANK'), 0)::DECIMAL(25,4) AS bank_quantity,
    coalesce(sum(quantity) FILTER (side = 'EXCHANGE'), 0)::DECIMAL(25,4) AS exchange_quantity,
    (bank_quantity - exchange_quantity)::DECIMAL(26,4) AS quantity_diff
FROM {{shared/reported_entries}} WHERE NOT is_break
GROUP BY product, counterparty, trade_date, direction, price
HAVING abs(bank_quantity - exchange_quantity) > 0.0001
