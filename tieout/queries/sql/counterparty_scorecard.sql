SELECT counterparty, count(*) AS contracts, count(*) FILTER (is_break) AS breaks,
    count(*) FILTER (is_critical) AS critical_alerts, (contracts - breaks) / contracts AS match_rate,
    coalesce(sum(abs(value_diff)) FILTER (recon_status = 'MISSING IN BANK'), 0) AS leakage_amount,
    coalesce(sum(abs(value_diff)) FILTER (recon_status = 'MISSING IN EXCHANGE'), 0) AS overpayment_amount,
    sum(abs(value_diff)) AS gross_diff, min(trade_date) FILTER (is_break) AS oldest_break_date,
    rank() OVER (ORDER BY gross_diff DESC) AS gross_rank
FROM {{shared/report}} GROUP BY counterparty
