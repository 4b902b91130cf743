WITH inserted AS (
    SELECT 'BANK' AS side, received_at::DATE - trade_date_aest AS lag
    FROM {{shared/valid_fills}} ANTI JOIN clearing_trades USING (trade_number, fill_sequence)
    QUALIFY row_number() OVER (PARTITION BY trade_number, fill_sequence ORDER BY arrival_no) = 1
    UNION ALL
    SELECT 'EXCHANGE', created_at::DATE - trade_date_utc::DATE FROM {{stream_exchange_load}}
)
SELECT side, lag::INT AS lag_days, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY side ORDER BY lag) / sum(count(*)) OVER (PARTITION BY side) AS cumulative_share
FROM inserted GROUP BY side, lag
