SELECT arrival_no, trade_number || '-' || fill_sequence AS fill_ref, missing_price, missing_quantity,
    'ALERT: Incomplete trade ' || fill_ref || ' missing price/qty' AS warning
FROM {{shared/checked_fills}}
WHERE missing_price OR missing_quantity
