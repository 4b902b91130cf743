WITH entry_versions AS {{shared/entry_versions}}, moments AS (
    SELECT report_key, unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01',
        INTERVAL 1 MONTH)) AS moment
    FROM (SELECT DISTINCT report_key FROM entry_versions)
)
SELECT moment::DATE AS as_of, recon_status, count(*) AS contracts, count(*) FILTER (is_critical) AS critical_alerts,
    sum(value_diff) AS net_diff, sum(abs(value_diff)) AS gross_diff
FROM {{shared/report_at}} GROUP BY ALL
