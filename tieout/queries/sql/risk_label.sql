SELECT product, counterparty, trade_date, direction, recon_status, value_diff,
    CASE recon_status WHEN 'MISSING IN BANK' THEN 'Revenue leakage' WHEN 'MISSING IN EXCHANGE' THEN 'Overpayment'
        ELSE 'Financial gap' END AS risk
FROM {{shared/report}} WHERE is_break
