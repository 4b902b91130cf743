SELECT 'BANK' AS side, trade_number AS source_id, fill_sequence, product, counterparty, trade_date, direction,
    NULL::TIMESTAMP AS traded_at, quantity, price, total_value::DECIMAL(31,8) AS amount
FROM {{shared/dated_fills}}
UNION ALL
SELECT 'EXCHANGE', unique_id, NULL, product, counterparty, trade_date, direction,
    trade_date_utc, abs(quantity), trade_price, (trade_price::DECIMAL(19,4) * abs(quantity))::DECIMAL(31,8)
FROM {{shared/dated_trades}}
