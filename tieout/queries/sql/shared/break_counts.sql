-- The size of the report on the table entries.
WITH fills AS (SELECT *, source_id AS trade_number, amount AS total_value FROM entries WHERE side = 'BANK'),
trades AS (SELECT *, source_id AS unique_id, price AS trade_price FROM entries WHERE side = 'EXCHANGE')
SELECT count(*) AS contracts, count(*) FILTER (is_break) AS breaks, count(*) FILTER (is_critical) AS critical_alerts,
    sum(abs(value_diff)) AS gross_diff
FROM {{shared/compared}} HAVING contracts > 0
