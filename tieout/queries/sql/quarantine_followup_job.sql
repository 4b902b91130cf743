WITH sent AS (
    SELECT 'BANK' AS side, arrival_no AS row_no, received_at, trade_number AS source_id, fill_sequence, reasons,
        fill_sequence AS part
    FROM {{shared/checked_fills}}
    UNION
    SELECT 'EXCHANGE', message_no, received_at, unique_id, NULL, reasons, 0 FROM {{shared/checked_messages}}
), good AS (
    SELECT side, source_id, part, row_no AS good_no, received_at AS good_at FROM sent WHERE reasons IS NULL
    UNION ALL
    SELECT 'BANK', trade_number, fill_sequence, NULL, NULL FROM clearing_trades
    UNION ALL
    SELECT 'EXCHANGE', unique_id, 0, NULL, NULL FROM exchange_trades
)
SELECT side, row_no, received_at, source_id, fill_sequence,
    CASE WHEN source_id IS NULL OR part IS NULL THEN 'UNIDENTIFIED' WHEN max(good_no) > row_no THEN 'RESENT'
        WHEN count(good.side) > 0 THEN 'KNOWN' ELSE 'OUTSTANDING' END AS outcome,
    min(good_no) FILTER (good_no > row_no) AS resent_no,
    arg_min(good_at, good_no) FILTER (good_no > row_no) AS resent_at
FROM sent LEFT JOIN good USING (side, source_id, part)
WHERE reasons IS NOT NULL
GROUP BY side, row_no, received_at, source_id, fill_sequence, part
