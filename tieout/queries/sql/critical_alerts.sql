SELECT *, CASE status WHEN 'MISSING IN BANK' THEN 'Revenue leakage' WHEN 'MISSING IN EXCHANGE' THEN 'Overpayment'
    ELSE 'Financial gap' END AS risk
FROM {{alert_columns}}
WHERE abs(amount_diff) >= 100 OR status LIKE 'MISSING%'
