SELECT unique_id, abs(quantity) AS quantity, (trade_price::DECIMAL(19,4) * abs(quantity))::DECIMAL(31,8) AS notional
FROM exchange_trades
