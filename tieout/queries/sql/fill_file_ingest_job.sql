WITH stored AS (FROM clearing_trades),
applied AS (SELECT *, [file_id, record_no] AS turn FROM {{shared/checked_records}} WHERE reasons IS NULL)
FROM {{shared/upserted}}
