WITH figures AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS row_no,
        unnest(['Total Contracts', 'Matched', 'Discrepancies', 'Missing Trades', 'Missing Invoices', 'Critical Alerts',
            'Total Discrepancy Amount']) AS label,
        unnest([total_contracts, matched, discrepancies, missing_trades, missing_invoices, critical_alerts,
            total_discrepancy_amount]) AS figure
    FROM {{run_summary}}
)
SELECT *, rpad(label, 25, ' ') || ': ' || CASE WHEN row_no < 7 THEN figure::BIGINT::VARCHAR
    ELSE regexp_replace(figure::VARCHAR, '0{1,7}$', '') END AS summary_line
FROM figures
