WITH breaks AS (FROM {{shared/report}} WHERE is_break), pairs AS (
    SELECT s.product, s.counterparty, s.trade_date, s.direction,
        CASE WHEN s.trade_date != c.trade_date THEN 'DAY' WHEN s.direction != c.direction THEN 'DIRECTION'
            ELSE 'COUNTERPARTY' END AS kind,
        s.quantity_diff, s.value_diff,
        c.counterparty AS other_counterparty, c.trade_date AS other_trade_date, c.direction AS other_direction
    FROM breaks s JOIN breaks c USING (product)
    WHERE s.quantity_diff > 0.0001
        AND abs(s.quantity_diff + c.quantity_diff) <= 0.0001 AND abs(s.value_diff + c.value_diff) <= 0.01
        AND abs(s.trade_date - c.trade_date) + (s.counterparty IS DISTINCT FROM c.counterparty)::INT
            + (s.direction != c.direction)::INT = 1
)
SELECT product, counterparty, trade_date, direction, kind, quantity_diff, value_diff, count(*) OVER w AS candidates,
    other_counterparty, other_trade_date, other_direction
FROM pairs
WINDOW w AS (PARTITION BY product, counterparty, trade_date, direction, kind)
QUALIFY row_number() OVER (w ORDER BY other_trade_date, other_counterparty NULLS FIRST, other_direction) = 1
