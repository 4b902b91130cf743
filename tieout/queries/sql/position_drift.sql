WITH nets AS (
    SELECT product, counterparty, trade_date,
        sum(bank_quantity * way)::DECIMAL(36,4) AS bank_net, sum(exchange_quantity * way)::DECIMAL(36,4) AS exchange_net
    FROM (SELECT *, (direction = 'BUY')::INT - (direction = 'SELL')::INT AS way FROM {{shared/report}}) GROUP BY ALL
), positions AS (
    SELECT *, (sum(bank_net) OVER w)::DECIMAL(36,4) AS bank_position,
        (sum(exchange_net) OVER w)::DECIMAL(36,4) AS exchange_position,
        (bank_position - exchange_position)::DECIMAL(37,4) AS drift
    FROM nets WINDOW w AS (PARTITION BY product, counterparty ORDER BY trade_date)
)
SELECT *, max(trade_date) FILTER (abs(drift) <= 0.0001) OVER (PARTITION BY product, counterparty ORDER BY trade_date)
    AS last_agreed_date
FROM positions
