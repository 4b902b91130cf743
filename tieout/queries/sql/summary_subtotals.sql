SELECT ['PRODUCT_MONTH', 'PRODUCT', 'MONTH', 'TOTAL'][grouping(product, trade_month) + 1] AS grain, product,
    trade_month,
    count(*) AS total_contracts,
    count(*) FILTER (recon_status = 'MATCHED') AS matched,
    count(*) FILTER (recon_status LIKE '%MISMATCH') AS discrepancies,
    count(*) FILTER (recon_status = 'MISSING IN BANK') AS missing_trades,
    count(*) FILTER (recon_status = 'MISSING IN EXCHANGE') AS missing_invoices,
    count(*) FILTER (is_critical) AS critical_alerts,
    coalesce(sum(abs(value_diff)), 0) AS total_discrepancy_amount
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS trade_month FROM {{shared/report}})
GROUP BY CUBE (product, trade_month)
