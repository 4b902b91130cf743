WITH numbered AS (
    SELECT *, count(price) OVER (PARTITION BY trade_number, fill_sequence ORDER BY arrival_no DESC) AS prices_to_come
    FROM {{shared/valid_fills}}
)
SELECT min(arrival_no) AS opened_no, trade_number, fill_sequence, arg_min(received_at, arrival_no) AS opened_at,
    max(received_at) FILTER (price IS NOT NULL) AS closed_at,
    floor((epoch_us(closed_at) - epoch_us(opened_at)) * 0.000001)::BIGINT AS wait_seconds,
    count(*) - count(price) AS unpriced_rows
FROM numbered GROUP BY trade_number, fill_sequence, prices_to_come HAVING unpriced_rows > 0
