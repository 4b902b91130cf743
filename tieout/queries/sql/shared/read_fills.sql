-- Every row of the table raw_fills with its fields typed, valued and checked. `sent` holds the original row.
WITH texts AS (
    SELECT sent, CASE WHEN COLUMNS(* EXCLUDE (sent)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (sent)) END
    FROM (
        SELECT raw_fills AS sent, trade_date_aest, trade_number, fill_sequence, product, market,
            direction, quantity, price, counterparty, fee
        FROM raw_fills
    )
), formats AS (
    SELECT *,
        regexp_full_match(COLUMNS('^(quantity|price|fee)$'), '[+-]?[0-9]+(,[0-9]+)?') AS '\1_fits',
        TRY_CAST(replace(COLUMNS('^(quantity|price|fee)$'), ',', '.') AS DECIMAL(18,7)) AS '\1_cast'
    FROM texts
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trade_date_aest, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND trade_date_aest NOT LIKE '%0000'
            THEN try_strptime(trade_date_aest, '%d/%m/%Y')::DATE END AS day_read,
        CASE WHEN regexp_full_match(fill_sequence, '[+-]?[0-9]+')
            THEN TRY_CAST(fill_sequence AS INT) END AS sequence_read,
        CASE WHEN quantity_fits AND abs(quantity_cast) < 99999999999.99995 THEN quantity_cast END AS quantity_read,
        CASE WHEN price_fits AND abs(price_cast) < 99999999999.99995 THEN price_cast END AS price_read,
        CASE WHEN fee_fits AND abs(fee_cast) < 99999999999.99995 THEN fee_cast END AS fee_read,
        TRY_CAST(round(price_read::DECIMAL(38,7) * quantity_read, 4) AS DECIMAL(15,4)) AS total_value
    FROM formats
)
SELECT sent, trade_number, sequence_read AS fill_sequence, product, market, direction, counterparty,
    quantity_read, price_read, fee_read, total_value,
    round(quantity_read, 4)::DECIMAL(15,4) AS quantity,
    round(price_read, 4)::DECIMAL(15,4) AS price,
    round(fee_read, 4)::DECIMAL(15,4) AS fee,
    day_read AS trade_date_aest,
    timezone('UTC', timezone('Australia/Sydney', day_read::TIMESTAMP)) AS trade_date_utc,
    t.price IS NULL AS missing_price,
    t.quantity IS NULL AS missing_quantity,
    t.price IS NOT NULL AND t.quantity IS NOT NULL AS is_complete,
    nullif(concat_ws(',',
        'trade_date_aest:' || CASE WHEN t.trade_date_aest IS NULL THEN 'missing' WHEN day_read IS NULL
            THEN 'malformed' END,
        'trade_number:' || CASE WHEN trade_number IS NULL THEN 'missing' END,
        'fill_sequence:' || CASE WHEN t.fill_sequence IS NULL THEN 'missing' WHEN sequence_read IS NULL
            THEN 'malformed' END,
        'product:' || CASE WHEN product IS NULL THEN 'missing' END,
        'direction:' || CASE WHEN direction IS NULL THEN 'missing' END,
        'quantity:' || CASE WHEN t.quantity IS NULL THEN 'missing' WHEN NOT quantity_fits THEN 'malformed'
            WHEN quantity_read IS NULL THEN 'range' END,
        'price:' || CASE WHEN NOT price_fits THEN 'malformed' WHEN price_fits AND price_read IS NULL THEN 'range' END,
        'fee:' || CASE WHEN NOT fee_fits THEN 'malformed' WHEN fee_fits AND fee_read IS NULL THEN 'range' END,
        'total_value:' || CASE WHEN price_read IS NOT NULL AND quantity_read IS NOT NULL AND total_value IS NULL
            THEN 'range' END
    ), '') AS reasons
FROM typed t
