WITH changes AS {{stream_alert_changes}}, raised AS (
    FROM changes WHERE alert_change = 'RAISED' UNION ALL BY NAME FROM {{shared/report}} WHERE is_critical
), lifetimes AS (
    SELECT product, counterparty, trade_date, direction, recon_status, value_diff, change_date AS raised_on, (
        SELECT min(c.change_date) FROM changes c
        WHERE c.alert_change = 'CLEARED' AND c.product = r.product AND c.counterparty = r.counterparty
            AND c.trade_date = r.trade_date AND c.direction = r.direction
            AND (r.change_date IS NULL OR c.change_date > r.change_date)
    ) AS cleared_on
    FROM raised r
)
SELECT *, (cleared_on - raised_on)::INT AS days_open FROM lifetimes
