WITH judged AS (
    SELECT quantity_tolerance, value_tolerance, value_diff, CASE WHEN recon_status LIKE 'MISSING%' THEN 'missing'
        WHEN abs(quantity_diff) > quantity_tolerance THEN 'quantity' WHEN abs(value_diff) > value_tolerance THEN 'value'
        WHEN recon_status IS NOT NULL THEN 'matched' END AS verdict
    FROM unnest([0, 0.0001, 0.01, 1]::DECIMAL(15,4)[]) q(quantity_tolerance)
    JOIN unnest([0, 0.01, 1, 100]::DECIMAL(15,4)[]) v(value_tolerance) ON true
    LEFT JOIN {{shared/report}} ON true
)
SELECT quantity_tolerance, value_tolerance,
    count(*) FILTER (verdict = 'matched') AS matched,
    count(*) FILTER (verdict = 'quantity') AS qty_mismatches,
    count(*) FILTER (verdict = 'value') AS value_mismatches,
    count(*) FILTER (verdict = 'missing') AS missing,
    coalesce(sum(abs(value_diff)) FILTER (verdict = 'matched'), 0) AS waived_amount
FROM judged GROUP BY ALL
