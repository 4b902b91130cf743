-- The table stored after the table applied, whose rows take effect in the order of their column turn.
WITH versions AS (
    SELECT *, false AS is_sent FROM stored
    UNION ALL BY NAME
    SELECT *, true AS is_sent, received_at AS created_at, received_at AS updated_at FROM applied
), earliest AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY trade_number, fill_sequence ORDER BY is_sent, turn) = 1
), latest AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY trade_number, fill_sequence ORDER BY is_sent DESC,
        turn DESC) = 1
)
SELECT trade_number, fill_sequence, e.product, e.market, e.direction, l.quantity, l.price, e.counterparty, e.fee,
    e.trade_date_aest, e.trade_date_utc, l.is_complete, l.total_value, e.created_at, l.updated_at
FROM earliest e JOIN latest l USING (trade_number, fill_sequence)
