WITH ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY abs(value_diff) DESC, product, counterparty NULLS FIRST, trade_date, direction, recon_status) AS place
    FROM {{shared/rendered_report}} WHERE is_critical
), pages AS (
    SELECT (place - 1) // 500 + 1 AS page_no, count(*) AS page_alerts,
        string_agg(mail_text, chr(10) ORDER BY place) AS details,
            string_agg(html_row, chr(10) ORDER BY place) AS html_rows
    FROM ranked GROUP BY page_no
), run AS (
    SELECT *, round(total_discrepancy_amount, 2) AS rounded,
        '$' || format('{:,}', trunc(rounded)::HUGEINT) || right(rounded::VARCHAR, 3) AS amount
    FROM {{run_summary}}
)
SELECT page_no,
    format('Alert: {} issue{} found ({})', critical_alerts, CASE WHEN critical_alerts = 1 THEN '' ELSE 's' END,
        amount) AS subject,
    page_alerts, details,
    format('Trade breaks as of December 01, 2025 at 08:00, page {}

Total Contracts: {}
Alerts Found: {}
Total Discrepancy: {}

{}
', page_no, total_contracts, critical_alerts, amount, details) AS text_body,
    format('<!DOCTYPE html>
<html><head><meta charset="utf-8"></head><body>
<h1>Trade breaks as of December 01, 2025 at 08:00, page {}</h1>
<ul><li>Total Contracts: {}</li><li>Alerts Found: {}</li><li>Total Discrepancy: {}</li></ul>
<table>
<tr><th>Product</th><th>Counterparty</th><th>Trade</th><th>Invoice</th><th>Diff</th></tr>
{}
</table>
</body></html>
', page_no, total_contracts, critical_alerts, amount, html_rows) AS html_body
FROM pages, run
