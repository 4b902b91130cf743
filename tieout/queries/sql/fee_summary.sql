SELECT date_trunc('month', trade_date_aest)::DATE AS trade_month, market, counterparty,
    count(*) AS fills, count(*) - count(fee) AS fills_without_fee,
    sum(greatest(fee, 0))::DECIMAL(25,4) AS charges, sum(least(fee, 0))::DECIMAL(25,4) AS rebates,
    (charges + rebates)::DECIMAL(25,4) AS net_fee,
    coalesce(sum(abs(quantity)) FILTER (fee IS NOT NULL), 0)::DECIMAL(25,4) AS billed_quantity,
    net_fee / nullif(billed_quantity, 0) AS fee_per_unit
FROM clearing_trades GROUP BY trade_month, market, counterparty
