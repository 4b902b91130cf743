WITH stored AS (FROM clearing_trades), applied AS (SELECT *, arrival_no AS turn FROM {{shared/valid_fills}})
FROM {{shared/upserted}}
