-- Every version of every fill and transaction, applied in order of receipt, with the time in which it counts.
WITH fill_versions AS (
    SELECT *, TIMESTAMP '-infinity' AS received_at FROM clearing_trades
    UNION ALL BY NAME
    FROM {{shared/valid_fills}}
), trade_versions AS (
    SELECT *, TIMESTAMP '-infinity' AS received_at FROM exchange_trades
    UNION ALL BY NAME
    FROM {{shared/valid_messages}}
), versions AS (
    SELECT true AS is_fill, first(product) OVER w AS product, first(counterparty) OVER w AS counterparty,
        first(trade_date_aest) OVER w AS trade_date, first(direction) OVER w AS direction,
        quantity AS signed_quantity, coalesce(total_value, 0)::DECIMAL(38,8) AS signed_value,
        received_at AS since, lead(received_at, 1, TIMESTAMP 'infinity') OVER w AS until
    FROM fill_versions
    WINDOW w AS (PARTITION BY trade_number, fill_sequence ORDER BY received_at, arrival_no)
    UNION ALL
    SELECT false, product, counterparty, trade_date_utc::DATE, direction,
        -abs(quantity), -trade_price::DECIMAL(19,4) * abs(quantity), received_at, TIMESTAMP 'infinity'
    FROM trade_versions
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY received_at, message_no) = 1
)
SELECT *, (product, counterparty, trade_date, direction, counterparty IS NULL AND is_fill) AS report_key FROM versions
