WITH lines AS (
    SELECT file_id, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM {{shared/file_lines}}
), split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS fields
    FROM lines
), bound AS (
    SELECT r.file_id, r.received_at, r.record_no, h.fields AS names,
        len(r.fields) != len(names) OR NOT list_has_all(names, [
            'trade_date_aest', 'trade_number', 'fill_sequence', 'product', 'market',
            'direction', 'quantity', 'price', 'counterparty', 'fee'
        ]) AS is_corrupt,
        CASE WHEN NOT is_corrupt THEN r.fields END AS cells
    FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
    WHERE r.record_no > 0
), raw_fills AS (
    SELECT file_id, received_at, record_no, is_corrupt,
        cells[list_position(names, 'trade_date_aest')] AS trade_date_aest,
        cells[list_position(names, 'trade_number')] AS trade_number,
        cells[list_position(names, 'fill_sequence')] AS fill_sequence,
        cells[list_position(names, 'product')] AS product,
        cells[list_position(names, 'market')] AS market,
        cells[list_position(names, 'direction')] AS direction,
        cells[list_position(names, 'quantity')] AS quantity,
        cells[list_position(names, 'price')] AS price,
        cells[list_position(names, 'counterparty')] AS counterparty,
        cells[list_position(names, 'fee')] AS fee
    FROM bound
)
SELECT sent.file_id, sent.record_no, sent.received_at, sent.is_corrupt, * FROM {{shared/read_fills}}
