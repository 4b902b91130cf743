WITH lined_up AS (
    SELECT trade_number, fill_sequence, NULL AS arrival_no, quantity, price, updated_at AS valid_from
    FROM clearing_trades
    UNION ALL
    SELECT trade_number, fill_sequence, arrival_no, quantity, price, received_at FROM {{shared/valid_fills}}
), starts AS (
    FROM lined_up
    WINDOW w AS (PARTITION BY trade_number, fill_sequence ORDER BY arrival_no NULLS FIRST)
    QUALIFY quantity IS DISTINCT FROM lag(quantity) OVER w OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT trade_number, fill_sequence, row_number() OVER v AS version_no, quantity, price, valid_from,
    lead(valid_from) OVER v AS valid_to, lead(quantity) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY trade_number, fill_sequence ORDER BY arrival_no NULLS FIRST)
