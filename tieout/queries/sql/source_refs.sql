WITH paged AS (
    SELECT *, (row_number() OVER w - 1) // 1000 + 1 AS page_no
    FROM {{table_scan}}
    WINDOW w AS (PARTITION BY product, counterparty, trade_date, direction, side ORDER BY source_id, fill_sequence)
)
SELECT product, counterparty, trade_date, direction, side, page_no, count(*) AS ref_count,
    string_agg(concat_ws('-', source_id, fill_sequence), ', ' ORDER BY source_id, fill_sequence) AS refs
FROM paged GROUP BY ALL
