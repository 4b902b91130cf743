SELECT trade_number, fill_sequence, product, trade_date_aest, price,
    min(trade_price) AS low_price, max(trade_price) AS high_price, count(*) AS transactions,
    (price - greatest(least(price, high_price), low_price))::DECIMAL(16,4) AS distance
FROM (SELECT *, unnest([trade_date_aest, trade_date_aest - 1]) AS trade_date FROM clearing_trades)
JOIN {{shared/dated_trades}} USING (product, trade_date)
GROUP BY trade_number, fill_sequence, product, trade_date_aest, price
HAVING price NOT BETWEEN low_price AND high_price
