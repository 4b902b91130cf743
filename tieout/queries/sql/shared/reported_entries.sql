-- Every fill and transaction with the outcome of its report row.
SELECT e.*, r.recon_status, r.quantity_diff, r.value_diff, r.is_break
FROM {{table_scan}} e JOIN {{shared/report}} r
    ON e.product = r.product AND e.counterparty IS NOT DISTINCT FROM r.counterparty
    AND e.trade_date = r.trade_date AND e.direction = r.direction AND r.recon_status != 'MISSING IN ' || e.side
