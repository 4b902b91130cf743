SELECT counterparty,
    CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30' WHEN age > 1 THEN '2-7'
        ELSE '0-1' END AS age_band,
    count(*) AS breaks, count(*) FILTER (is_critical) AS critical_alerts, sum(abs(value_diff)) AS gross_diff,
    max(age)::INT AS max_age_days
FROM (SELECT *, max(trade_date) OVER () - trade_date AS age FROM {{shared/report}})
WHERE is_break GROUP BY ALL
