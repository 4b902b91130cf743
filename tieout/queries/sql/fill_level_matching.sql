WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, product, counterparty, trade_date, direction, quantity, price
        ORDER BY traded_at, source_id, fill_sequence) AS k
    FROM {{table_scan}}
)
SELECT b.source_id AS trade_number, b.fill_sequence, x.source_id AS unique_id,
    CASE WHEN x.side IS NULL THEN 'BANK ONLY' WHEN b.side IS NULL THEN 'EXCHANGE ONLY' ELSE 'PAIRED' END AS outcome,
    product, counterparty, trade_date, direction, quantity, price
FROM (FROM numbered WHERE side = 'BANK') b FULL JOIN (FROM numbered WHERE side = 'EXCHANGE') x
    USING (product, counterparty, trade_date, direction, quantity, price, k)
