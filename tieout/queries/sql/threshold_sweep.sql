WITH judged AS (
    SELECT *, recon_status LIKE 'MISSING%' OR abs(value_diff) >= threshold AS is_alert
    FROM unnest([1, 10, 100, 1000, 10000]::DECIMAL(15,4)[]) t(threshold) LEFT JOIN {{shared/report}} ON true
)
SELECT threshold, count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_alert AND recon_status NOT LIKE 'MISSING%') AS mismatch_alerts,
    coalesce(sum(abs(value_diff)) FILTER (is_alert), 0) AS alerted_amount,
    count(DISTINCT counterparty) FILTER (is_alert) AS counterparties,
    count(*) FILTER (is_break AND NOT is_alert) AS silent_breaks,
    coalesce(sum(abs(value_diff)) FILTER (is_break AND NOT is_alert), 0) AS silent_amount
FROM judged GROUP BY ALL
