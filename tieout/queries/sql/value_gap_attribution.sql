WITH unvalued AS (
    SELECT product, counterparty, trade_date, direction, sum(quantity) AS size
    FROM {{shared/dated_fills}} WHERE total_value IS NULL GROUP BY ALL
), scaled AS (
    SELECT *, replace(abs(exchange_value)::VARCHAR, '.', '')::HUGEINT AS v, (exchange_quantity * 10000)::HUGEINT AS q
    FROM {{shared/report}} WHERE recon_status LIKE '%MISMATCH'
)
SELECT product, counterparty, trade_date, direction, recon_status, value_diff,
    (CASE WHEN q = 0 THEN 0 ELSE sign(exchange_value) * ((2 * v + q) // (2 * q)) END::BIGINT * 0.0001)::DECIMAL(15,4)
        AS exchange_price,
    coalesce(size, 0)::DECIMAL(25,4) AS unvalued_quantity,
    (quantity_diff * exchange_price)::DECIMAL(38,8) AS quantity_effect,
    (-unvalued_quantity * exchange_price)::DECIMAL(38,8) AS unvalued_effect,
    value_diff - quantity_effect - unvalued_effect AS price_effect
FROM scaled LEFT JOIN unvalued USING (product, counterparty, trade_date, direction)
