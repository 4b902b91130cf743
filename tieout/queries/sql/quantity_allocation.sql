WITH laid AS (
    SELECT *, sum(quantity) OVER w AS upto, upto - quantity AS since
    FROM {{table_scan}} WHERE quantity > 0
    WINDOW w AS (PARTITION BY side, product, counterparty, trade_date, direction ORDER BY traded_at, source_id,
        fill_sequence)
)
SELECT b.source_id AS trade_number, b.fill_sequence, x.source_id AS unique_id,
    (least(b.upto, x.upto) - greatest(b.since, x.since))::DECIMAL(15,4) AS allocated_quantity,
    (allocated_quantity::DECIMAL(19,4) * (b.price - x.price))::DECIMAL(32,8) AS value_gap
FROM laid b JOIN laid x USING (product, counterparty, trade_date, direction)
WHERE b.side = 'BANK' AND x.side = 'EXCHANGE' AND b.since < x.upto AND x.since < b.upto
