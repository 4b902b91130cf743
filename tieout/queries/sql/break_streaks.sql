WITH days AS (
    SELECT product, counterparty, trade_date, count(*) FILTER (is_break) AS n,
        sum(abs(value_diff)) FILTER (is_break) AS gap,
        row_number() OVER (PARTITION BY product, counterparty ORDER BY trade_date DESC) AS days_back
    FROM {{shared/report}} WHERE counterparty IS NOT NULL GROUP BY product, counterparty, trade_date
), islands AS (
    SELECT *, days_back - row_number() OVER (PARTITION BY product, counterparty ORDER BY days_back) AS island
    FROM days WHERE n > 0
)
SELECT product, counterparty, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS trading_days,
    sum(n)::BIGINT AS breaks, sum(gap) AS gross_diff, island = 0 AS is_open
FROM islands GROUP BY product, counterparty, island HAVING count(*) >= 2
