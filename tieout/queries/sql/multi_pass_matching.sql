WITH after_1 AS (
    WITH offered AS (SELECT *, [fill_sequence] AS sequences, (trade_date, quantity, price) AS terms FROM {{table_scan}})
    SELECT *, 1 AS pass_no FROM {{shared/kth_pairs}}
), after_2 AS (
    WITH linked AS (FROM after_1), offered AS (
        SELECT side, source_id, traded_at, product, counterparty, direction,
            list(fill_sequence ORDER BY fill_sequence) AS sequences, (trade_date, sum(quantity), price) AS terms
        FROM {{shared/unlinked}} GROUP BY side, source_id, traded_at, product, counterparty, direction, trade_date,
            price
    )
    FROM linked UNION ALL SELECT *, 2 FROM {{shared/kth_pairs}}
), after_3 AS (
    WITH linked AS (FROM after_2), offered AS (
        SELECT *, [fill_sequence] AS sequences,
            (coalesce(timezone('Australia/Sydney', timezone('UTC', traded_at))::DATE, trade_date), quantity,
                price) AS terms
        FROM {{shared/unlinked}}
    )
    FROM linked UNION ALL SELECT *, 3 FROM {{shared/kth_pairs}}
), after_4 AS (
    WITH linked AS (FROM after_3), offered AS (
        SELECT *, [fill_sequence] AS sequences, (trade_date, quantity) AS terms FROM {{shared/unlinked}}
    )
    FROM linked UNION ALL SELECT *, 4 FROM {{shared/kth_pairs}}
)
SELECT trade_number, fill_sequence, pass_no, unique_id
FROM clearing_trades LEFT JOIN after_4 USING (trade_number, fill_sequence)
