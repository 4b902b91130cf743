WITH records AS (
    SELECT *, (record_no - 1) // 1000 AS chunk FROM {{shared/checked_records}}
), committed AS (
    FROM records QUALIFY count(reasons) OVER (PARTITION BY file_id ORDER BY chunk) = 0
), inserted AS (
    FROM committed ANTI JOIN clearing_trades USING (trade_number, fill_sequence)
    QUALIFY row_number() OVER (PARTITION BY trade_number, fill_sequence ORDER BY file_id, record_no) = 1
), runs AS (
    SELECT file_id, len(lines) > 0 AS has_header,
        (SELECT count(*) FROM records WHERE file_id = f.file_id) AS record_count,
        (SELECT min(record_no) FROM records WHERE file_id = f.file_id AND reasons IS NOT NULL) AS first_bad_record,
        (SELECT count(DISTINCT chunk) FROM committed WHERE file_id = f.file_id) AS chunks_committed,
        (SELECT count(*) FROM committed WHERE file_id = f.file_id) AS rows_committed,
        (SELECT count(*) FROM inserted WHERE file_id = f.file_id) AS rows_inserted
    FROM {{shared/file_lines}} f
)
SELECT * EXCLUDE (has_header),
    ((SELECT count(*) FROM clearing_trades) + sum(rows_inserted) OVER (ORDER BY file_id))::BIGINT AS ledger_rows,
    CASE WHEN has_header AND first_bad_record IS NULL THEN 'COMPLETE' ELSE 'FAILED' END AS status
FROM runs
