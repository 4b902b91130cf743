WITH versions AS (
    FROM clearing_trades UNION ALL BY NAME FROM {{shared/valid_fills}}
), cells AS (
    SELECT arrival_no, trade_number, fill_sequence,
        unnest(['product', 'market', 'direction', 'counterparty', 'fee', 'trade_date_aest']) AS field_name,
        unnest([product, market, direction, counterparty, fee::VARCHAR, trade_date_aest::VARCHAR]) AS sent_value
    FROM versions
)
SELECT arrival_no, field_name, trade_number, fill_sequence, first(sent_value) OVER w AS kept_value, sent_value
FROM cells
WINDOW w AS (PARTITION BY trade_number, fill_sequence, field_name ORDER BY arrival_no NULLS FIRST)
QUALIFY kept_value IS DISTINCT FROM sent_value
