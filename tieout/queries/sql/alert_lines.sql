SELECT product, counterparty, trade_date, direction, recon_status AS status,
    'Contract: ' || product || ' | Counterparty: ' || party || chr(10)
        || rpad('Status:', 10, ' ') || recon_status || chr(10) || rpad('Diff:', 10, ' ') || value_diff_text AS log_text,
    CASE recon_status WHEN 'MISSING IN BANK' THEN 'RISK: Revenue leakage - trade exists but no bank record.'
        WHEN 'MISSING IN EXCHANGE' THEN 'RISK: Overpayment - bank record exists without matching trade.'
        ELSE 'VALUE MISMATCH: Financial gap of ' || value_diff_text END AS risk_text,
    mail_text, html_row
FROM {{shared/rendered_report}} WHERE is_critical
