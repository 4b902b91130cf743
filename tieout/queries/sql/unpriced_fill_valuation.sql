SELECT trade_number, fill_sequence, f.product, trade_date_aest, f.quantity,
    unique_id AS mark_id, x.trade_date_utc AS mark_time, trade_price AS mark_price,
    (f.quantity::DECIMAL(19,4) * trade_price)::DECIMAL(31,8) AS estimated_value
FROM clearing_trades f LEFT JOIN {{shared/dated_trades}} x ON x.product = f.product
    AND x.trade_date <= f.trade_date_aest
WHERE price IS NULL
QUALIFY row_number() OVER (PARTITION BY trade_number, fill_sequence ORDER BY mark_time DESC, mark_id DESC) = 1
