SELECT (e.product, e.counterparty, e.direction) AS spelling, * REPLACE (
    upper(regexp_replace(trim(product, ' '), ' +', ' ', 'g')) AS product,
    nullif(upper(regexp_replace(trim(counterparty, ' '), ' +', ' ', 'g')), '') AS counterparty,
    upper(regexp_replace(trim(direction, ' '), ' +', ' ', 'g')) AS direction)
FROM {{table_scan}} e
