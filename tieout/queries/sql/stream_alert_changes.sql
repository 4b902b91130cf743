WITH entry_versions AS {{shared/entry_versions}}, touched AS (
    SELECT DISTINCT report_key, since::DATE AS change_date FROM entry_versions WHERE isfinite(since)
), moments AS (
    SELECT DISTINCT report_key, unnest([change_date, change_date + 1])::TIMESTAMP AS moment FROM touched
), states AS {{shared/report_at}}
SELECT change_date, n.product, n.counterparty, n.trade_date, n.direction, n.recon_status,
    CASE WHEN n.is_critical THEN 'RAISED' ELSE 'CLEARED' END AS alert_change, n.value_diff
FROM touched t
JOIN states n ON n.report_key = t.report_key AND n.moment = change_date + 1
LEFT JOIN states o ON o.report_key = t.report_key AND o.moment = change_date
WHERE n.is_critical != coalesce(o.is_critical, false)
