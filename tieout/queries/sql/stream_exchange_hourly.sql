WITH counted AS (
    FROM {{shared/valid_messages}} QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY message_no) = 1
)
SELECT product, date_trunc('hour', trade_date_utc) AS hour_start, count(*) AS transactions,
    sum(abs(quantity))::DECIMAL(25,4) AS volume,
        sum(trade_price::DECIMAL(19,4) * abs(quantity))::DECIMAL(37,8) AS notional,
    min(trade_price) AS low_price, max(trade_price) AS high_price,
    count(*) FILTER (received_at > trade_date_utc + INTERVAL 1 HOUR) AS late_transactions
FROM counted GROUP BY ALL
