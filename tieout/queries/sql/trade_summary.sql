WITH numbered AS (
    SELECT *, count(*) FILTER (fill_sequence >= 1) OVER (PARTITION BY trade_number ORDER BY fill_sequence) AS due
    FROM clearing_trades
)
SELECT trade_number, count(*) AS fills, count(*) - count(price) AS unpriced_fills,
    min(trade_date_aest) AS first_date, max(trade_date_aest) AS last_date,
        count(DISTINCT counterparty) AS counterparties,
    sum(quantity)::DECIMAL(25,4) AS quantity, sum(total_value)::DECIMAL(25,4) AS total_value,
        sum(fee)::DECIMAL(25,4) AS fees,
    sum(price::DECIMAL(19,4) * abs(quantity)) / nullif(sum(abs(quantity)) FILTER (price IS NOT NULL),
        0) AS average_price,
    greatest(max(fill_sequence), 0) - max(due) AS missing_fills,
    (min(due) FILTER (fill_sequence > due))::INT AS first_missing
FROM numbered GROUP BY trade_number
