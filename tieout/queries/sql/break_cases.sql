WITH RECURSIVE breaks AS (
    SELECT *, row_number() OVER (ORDER BY trade_date, product, counterparty, direction) AS id
    FROM {{shared/report}} WHERE is_break AND counterparty IS NOT NULL
), held AS (
    SELECT DISTINCT id, trade_number FROM breaks JOIN {{shared/dated_fills}}
        USING (product, counterparty, trade_date, direction)
), links AS (
    SELECT a.id, b.id AS other FROM breaks a JOIN breaks b USING (product, counterparty)
    WHERE abs(a.trade_date - b.trade_date) <= 1
    UNION
    SELECT a.id, b.id FROM held a JOIN held b USING (trade_number)
), reached AS (
    SELECT id, id AS origin FROM breaks
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT b.product, b.counterparty, b.trade_date, b.direction, c.product AS case_product,
    c.counterparty AS case_counterparty,
    c.trade_date AS case_trade_date, c.direction AS case_direction,
    count(*) OVER (PARTITION BY c.id) AS case_breaks, sum(b.value_diff) OVER (PARTITION BY c.id) AS case_net_diff
FROM (SELECT id, min(origin) AS origin FROM reached GROUP BY id) r
JOIN breaks b ON b.id = r.id JOIN breaks c ON c.id = r.origin
