FROM {{alert_digest}}
