SELECT count(*) AS records_read, count(reasons) AS records_rejected,
    count(*) FILTER (NOT is_corrupt AND NOT is_complete) AS records_incomplete,
    count(DISTINCT (trade_number, fill_sequence)) FILTER (reasons IS NULL) AS ledger_rows
FROM {{shared/checked_records}}
