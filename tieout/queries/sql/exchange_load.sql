SELECT DISTINCT message_no, unique_id, product, trade_type, direction, quantity, trade_price, counterparty,
    trade_date_utc, received_at AS created_at, received_at AS updated_at
FROM {{shared/valid_messages}}
