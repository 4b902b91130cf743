WITH typed AS (
    SELECT *,
        regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?') AS quantity_fits,
        regexp_full_match(trade_price, '[+-]?[0-9]+(\.[0-9]+)?') AS price_fits,
        CASE WHEN quantity_fits THEN TRY_CAST(quantity AS DECIMAL(38,4)) END AS quantity_read,
        CASE WHEN price_fits THEN TRY_CAST(trade_price AS DECIMAL(38,4)) END AS price_read,
        CASE WHEN regexp_full_match(trade_date_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND trade_date_utc NOT LIKE '0000%' THEN try_strptime(trade_date_utc, '%Y-%m-%d %H:%M:%S') END AS time_read
    FROM exchange_feed
)
SELECT message_no, received_at, unique_id, product, trade_type, direction, counterparty, time_read AS trade_date_utc,
    TRY_CAST(quantity_read AS DECIMAL(15,4)) AS quantity,
    TRY_CAST(price_read AS DECIMAL(15,4)) AS trade_price,
    nullif(concat_ws(',',
        'unique_id:' || CASE WHEN unique_id IS NULL THEN 'missing' END,
        'product:' || CASE WHEN product IS NULL THEN 'missing' END,
        'direction:' || CASE WHEN direction IS NULL THEN 'missing' END,
        'quantity:' || CASE WHEN t.quantity IS NULL THEN 'missing' WHEN NOT quantity_fits THEN 'malformed'
            WHEN (abs(quantity_read) < 100000000000) IS NOT TRUE THEN 'range' END,
        'trade_price:' || CASE WHEN t.trade_price IS NULL THEN 'missing' WHEN NOT price_fits THEN 'malformed'
            WHEN (abs(price_read) < 100000000000) IS NOT TRUE THEN 'range' END,
        'trade_date_utc:' || CASE WHEN t.trade_date_utc IS NULL THEN 'missing' WHEN time_read IS NULL
            THEN 'malformed' END
    ), '') AS reasons
FROM typed t
