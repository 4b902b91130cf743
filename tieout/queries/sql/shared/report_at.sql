-- For each report_key and moment in the table moments, the report row made of all that was received before it.
SELECT report_key, moment, product, counterparty, trade_date, direction, sum(signed_value) AS value_diff,
    CASE WHEN NOT bool_or(is_fill) THEN 'MISSING IN BANK' WHEN bool_and(is_fill) THEN 'MISSING IN EXCHANGE'
        WHEN abs(sum(signed_quantity)) > 0.0001 THEN 'QTY MISMATCH' WHEN abs(value_diff) > 0.01 THEN 'VALUE MISMATCH'
        ELSE 'MATCHED' END AS recon_status,
    recon_status LIKE 'MISSING%' OR abs(value_diff) >= 100 AS is_critical
FROM moments JOIN entry_versions USING (report_key)
WHERE since < moment AND moment <= until
GROUP BY report_key, moment, product, counterparty, trade_date, direction
