WITH checked AS {{shared/checked_fills}}, versions AS (
    SELECT trade_number, fill_sequence, NULL AS arrival_no, quantity, price FROM clearing_trades
    UNION ALL
    SELECT trade_number, fill_sequence, arrival_no, quantity, price FROM checked WHERE reasons IS NULL
), outcomes AS (
    SELECT arrival_no, CASE WHEN row_number() OVER w = 1 THEN 'inserted'
        WHEN quantity IS DISTINCT FROM lag(quantity) OVER w OR price IS DISTINCT FROM lag(price) OVER w THEN 'changed'
        ELSE 'unchanged' END AS outcome
    FROM versions
    WINDOW w AS (PARTITION BY trade_number, fill_sequence ORDER BY arrival_no NULLS FIRST)
)
SELECT batch_id, min(received_at) AS received_at, count(*) AS rows_read,
    count(*) FILTER (NOT is_complete) AS rows_incomplete,
    count(reasons) AS rows_rejected,
    count(*) FILTER (outcome = 'inserted') AS rows_inserted,
    count(*) FILTER (outcome = 'changed') AS rows_changed,
    count(*) FILTER (outcome = 'unchanged') AS rows_unchanged
FROM checked LEFT JOIN outcomes USING (arrival_no)
GROUP BY batch_id
