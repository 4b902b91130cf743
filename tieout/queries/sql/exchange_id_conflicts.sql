WITH versions AS (
    FROM exchange_trades UNION ALL BY NAME FROM {{shared/valid_messages}}
), cells AS (
    SELECT unique_id, message_no, unnest(range(7)) AS field_no,
        unnest(['product', 'trade_type', 'direction', 'quantity', 'trade_price', 'counterparty',
            'trade_date_utc']) AS field,
        unnest([product, trade_type, direction, quantity::VARCHAR, trade_price::VARCHAR, counterparty,
            trade_date_utc::VARCHAR]) AS content
    FROM versions
), differing AS (
    SELECT *, first(message_no) OVER w IS NULL AS is_stored
    FROM cells
    WINDOW w AS (PARTITION BY unique_id, field ORDER BY message_no NULLS FIRST)
    QUALIFY content IS DISTINCT FROM first(content) OVER w
)
SELECT unique_id, is_stored, count(DISTINCT message_no) AS conflicts, min(message_no) AS first_message_no,
    array_to_string([f.field FOR f IN list_sort(list(DISTINCT {'no': field_no, 'field': field}))],
        ',') AS differing_fields
FROM differing GROUP BY unique_id, is_stored
