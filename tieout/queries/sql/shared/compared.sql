-- The full outer join of the totals of the tables fills and trades, with differences and status.
WITH b AS (
    SELECT product, counterparty, trade_date, direction, count(*) AS n, sum(quantity) AS size,
        sum(total_value) AS worth,
        string_agg(trade_number || '-' || fill_sequence, ', ' ORDER BY trade_number, fill_sequence) AS refs
    FROM fills GROUP BY ALL
), x AS (
    SELECT product, counterparty, trade_date, direction, count(*) AS n, sum(abs(quantity)) AS size,
        sum(trade_price::DECIMAL(19,4) * abs(quantity)) AS worth, string_agg(unique_id, ', ' ORDER BY unique_id) AS refs
    FROM trades GROUP BY ALL
)
SELECT product, counterparty, trade_date, direction,
    coalesce(b.size, 0)::DECIMAL(25,4) AS bank_quantity,
    coalesce(x.size, 0)::DECIMAL(25,4) AS exchange_quantity,
    (bank_quantity - exchange_quantity)::DECIMAL(26,4) AS quantity_diff,
    coalesce(b.worth, 0)::DECIMAL(25,4) AS bank_value,
    coalesce(x.worth, 0)::DECIMAL(37,8) AS exchange_value,
    (bank_value - exchange_value)::DECIMAL(38,8) AS value_diff,
    b.refs AS bank_refs,
    x.refs AS exch_refs,
    coalesce(b.n, 0) AS bank_records,
    coalesce(x.n, 0) AS exchange_records,
    CASE WHEN bank_records = 0 THEN 'MISSING IN BANK' WHEN exchange_records = 0 THEN 'MISSING IN EXCHANGE'
        WHEN abs(quantity_diff) > 0.0001 THEN 'QTY MISMATCH' WHEN abs(value_diff) > 0.01 THEN 'VALUE MISMATCH'
        ELSE 'MATCHED' END AS recon_status,
    recon_status != 'MATCHED' AS is_break,
    recon_status LIKE 'MISSING%' OR abs(value_diff) >= 100 AS is_critical
FROM b FULL JOIN x USING (product, counterparty, trade_date, direction)
