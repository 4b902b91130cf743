WITH booked AS (
    SELECT source_id AS trade_number, count(*) AS fills, coalesce(sum(amount), 0)::DECIMAL(25,4) AS total_value,
        bool_or(quantity_diff > 0.0001) AS bank_surplus,
        list((fill_sequence, product, counterparty, direction, trade_date, quantity, price)
            ORDER BY fill_sequence) AS content
    FROM {{shared/reported_entries}} WHERE side = 'BANK' GROUP BY source_id
)
SELECT trade_number, min(trade_number) OVER w AS original_trade, count(*) OVER w AS copies, fills, total_value,
    bank_surplus
FROM booked WINDOW w AS (PARTITION BY content) QUALIFY trade_number != original_trade
